"""Customer segment trends per order date.

A literal translation joins every order date to every customer version
valid on it, which grows as dates x customers.  Instead each customer's
segment timeline is cut into intervals, and the number of customers in a
segment on a day is a running sum of +1 at interval starts and -1 at
interval ends.  That state is one row per (segment, day with a change),
which is bounded by the calendar, not by the number of customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import round_half_up, safe_ratio, upper_trim
from tidemark.operators.latest import greater_row, pick_one
from tidemark.plans.current import current_orders
from tidemark.sources.feeds import Feeds

DEFAULT_FLOOR = dt.date(2023, 1, 1)


def segment_intervals(customers: DataFrame) -> DataFrame:
    """Per customer, maximal day intervals [start_day, end_day) in one
    segment.  The segment on a day is that of the record with the greatest
    ``last_updated`` on or before it; ``end_day`` is NULL while it lasts."""
    rows = customers.where(F.col("customer_id").isNotNull() & F.col("last_updated").isNotNull()
                           & F.col("customer_segment").isNotNull())
    rows = rows.withColumn("day", F.to_date("last_updated")).withColumn("segment", upper_trim("customer_segment"))
    order = [F.col("last_updated").desc(), F.col("ingestion_timestamp").desc(),
             F.col("source_file").desc_nulls_last()] + greater_row(customers)
    daily = pick_one(rows, ["customer_id", "day"], order).select("customer_id", "day", "segment")
    w = Window.partitionBy("customer_id").orderBy("day")
    daily = daily.withColumn("_prev", F.lag("segment").over(w)).withColumn(
        "_first", F.lag("day").over(w).isNull())
    starts = daily.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("segment")))
    return starts.select("customer_id", F.col("day").alias("start_day"), "segment",
                         F.lead("day").over(w).alias("end_day"), F.col("_first").alias("is_first"))


def customer_segment_trends(feeds: Feeds, floor: dt.date = DEFAULT_FLOOR) -> DataFrame:
    """Per order date after ``floor`` and segment holding a customer that
    day: active, new and departing customers, and that segment's revenue."""
    intervals = segment_intervals(feeds.customers)
    orders = current_orders(feeds.orders, by_created_at=False).where(
        F.col("order_date").isNotNull() & (F.col("order_date") > F.lit(floor)))
    # The report's dates: distinct order dates, bounded by the calendar.
    dates = orders.select(F.col("order_date").alias("d")).distinct()

    deltas = intervals.select("segment", F.col("start_day").alias("day"), F.lit(1).alias("delta")).unionByName(
        intervals.where(F.col("end_day").isNotNull()).select("segment", F.col("end_day").alias("day"),
                                                             F.lit(-1).alias("delta")))
    steps = deltas.groupBy("segment", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("segment").orderBy("day")
    steps = steps.withColumn("active", F.sum("delta").over(w)).withColumn("until", F.lead("day").over(w))
    steps = steps.where(F.col("active") > 0)
    # Step values at each report date; both sides are bounded by the
    # calendar (days x segments), so the dates are broadcast.
    active = steps.join(F.broadcast(dates), (F.col("day") <= F.col("d"))
                        & (F.col("until").isNull() | (F.col("d") < F.col("until")))).select(
        F.col("d").alias("snapshot_date"), F.col("segment").alias("customer_segment"), "active")

    new = intervals.where("is_first").groupBy(F.col("start_day").alias("snapshot_date"),
                                               F.col("segment").alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("new"))
    churned = intervals.where(F.col("end_day").isNotNull()).groupBy(
        F.col("end_day").alias("snapshot_date"), F.col("segment").alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("churned"))
    # Revenue: pre-aggregate per (customer, day) so a customer with many
    # orders meets its intervals once per day.
    spend = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_date").agg(
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("amount"))
    iv = intervals.select(F.col("customer_id").alias("_cid"), "start_day", "end_day", "segment")
    revenue = spend.join(iv, (spend.customer_id == iv._cid) & (iv.start_day <= spend.order_date)
                         & (iv.end_day.isNull() | (spend.order_date < iv.end_day))).groupBy(
        F.col("order_date").alias("snapshot_date"), F.col("segment").alias("customer_segment")).agg(
        F.sum("amount").alias("revenue"))

    keys = ["snapshot_date", "customer_segment"]
    out = active.join(new, keys, "left").join(churned, keys, "left").join(revenue, keys, "left")
    rev = F.coalesce(F.col("revenue"), F.lit(0))
    return out.select(
        "snapshot_date", "customer_segment",
        F.col("active").cast("bigint").alias("active_customers"),
        F.coalesce(F.col("new"), F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce(F.col("churned"), F.lit(0)).cast("bigint").alias("churned_customers"),
        rev.cast("decimal(18,2)").alias("total_revenue"),
        round_half_up(safe_ratio(rev, F.col("active"), 2), 2).cast("decimal(18,2)").alias(
            "avg_revenue_per_customer"))
