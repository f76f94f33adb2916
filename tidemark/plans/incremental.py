"""Incremental maintenance of the four KPI tables from the silver tables.

Each refresh takes the stored KPI table (or None on the first run) and the
current silver tables, recomputes only the keys its mark selects, and
returns the next state of the table, ready to be written to a new path:

* daily sales: every date from the stored maximum order date onward, over
  every order version joined to its lines (revenue adds the header amount
  once per line, as the source system's report does);
* customer lifetime value: customers with a current order dated on or
  after the stored maximum last order date;
* product performance: products with lines processed since the last
  refresh time;
* segment trends: order dates after the stored maximum snapshot date,
  appended and never revised.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import line_total, round_half_up, safe_ratio
from tidemark.operators.merge import insert_missing, upsert
from tidemark.plans import history
from tidemark.session import materialize
from tidemark.sources.feeds import Feeds

FLOOR_DATE = dt.date(1900, 1, 1)
FLOOR_TIMESTAMP = dt.datetime(1900, 1, 1)
SEGMENT_FLOOR = dt.date(2023, 1, 1)
OPEN_END = dt.date(9999, 12, 31)


@dataclass(frozen=True)
class Silver:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    def __iter__(self):
        return iter((self.customers, self.products, self.orders, self.items))


# Times within a run day at which the silver load processes its rows.
SILVER_TIME = dt.time(6, 30)


def silver_as_of(feeds: Feeds, through: dt.date | None = None) -> Silver:
    """The silver tables as they stand after the run of ``through`` (all
    runs when None), rebuilt from the loaded feeds.  The version tables are
    written once below the checkpoint folder, since every KPI refresh
    reads them several times."""
    if through is not None:
        cut = F.to_date("ingestion_timestamp") <= F.lit(through)
        feeds = Feeds(feeds.customers.where(cut), feeds.products.where(cut), feeds.orders.where(cut),
                      feeds.items.where(cut))
    v = history.all_versions(feeds, materialize=True)
    return silver_at(v, stored_items(feeds, v), None)


def stored_items(feeds: Feeds, v: history.Versions) -> DataFrame:
    return materialize(loaded_items(feeds, v), "order-items")


def loaded_items(feeds: Feeds, v: history.Versions) -> DataFrame:
    return history.order_items(feeds.items, v.orders, v.products).withColumn(
        "processed_timestamp", F.timestamp_add("MINUTE", F.lit(SILVER_TIME.hour * 60 + SILVER_TIME.minute),
                                               F.col("load_date").cast("timestamp_ntz")))


def silver_at(v: history.Versions, items: DataFrame, through: dt.date | None) -> Silver:
    """The silver tables after the run of ``through``, from the versions of
    all runs.  History only grows, so the earlier state is the versions
    opened by then, with a version closed only if its successor had opened
    by then."""
    def tables(customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame) -> Silver:
        return Silver(history.customers_table(customers, *history.dimension_times()), history.products_table(products, *history.dimension_times()),
                      history.orders_table(orders, *history.order_times()), lines)

    if through is None:
        return tables(v.customers, v.products, v.orders, items)
    day = F.lit(through)

    def cut(df: DataFrame) -> DataFrame:
        later = F.col("_next_run") > day
        return df.where(F.col("run_date") <= day).withColumn(
            "_next_loaded", F.when(~later, F.col("_next_loaded"))).withColumn("_next_run", F.when(~later, F.col("_next_run")))

    orders = cut(v.orders)
    orders = orders.withColumn("_next_created", F.when(F.col("_next_run").isNull(), F.lit(None)).otherwise(
        F.col("_next_created")))
    return tables(cut(v.customers), cut(v.products), orders, items.where(F.col("load_date") <= day))


def _max_or(df: DataFrame | None, column: str, floor):
    if df is None:
        return floor
    value = df.agg(F.max(column)).first()[0]
    return floor if value is None else value


# -- daily sales --------------------------------------------------------------

DAILY_COLUMNS = ["order_date", "total_orders", "total_revenue", "total_units_sold", "avg_order_value",
                 "cancelled_orders", "cancellation_rate"]


def refresh_daily_sales(prior: DataFrame | None, silver: Silver) -> DataFrame:
    mark = _max_or(prior, "order_date", FLOOR_DATE)
    orders = silver.orders.where(F.col("order_date") >= F.lit(mark)).select(
        "order_sk", "order_id", "order_date", F.coalesce("total_amount", F.lit(0)).alias("amount"),
        F.coalesce(F.upper("order_status") == "CANCELLED", F.lit(False)).alias("cancelled"))
    lines = silver.items.select("order_sk", F.coalesce("quantity", F.lit(0)).alias("qty"),
                                F.coalesce("unit_price", F.lit(0)).alias("price"))
    base = orders.join(lines, "order_sk", "left").fillna({"qty": 0})
    base = base.withColumn("price", F.coalesce("price", F.lit(0).cast("decimal(10,2)")))
    live = ~F.col("cancelled")
    # Per (date, order) first: the distinct counts then become plain counts.
    per_order = base.groupBy("order_date", "order_id").agg(
        F.sum(F.when(live, F.col("amount")).otherwise(0)).alias("revenue"),
        F.sum(F.when(live, F.col("qty")).otherwise(0)).alias("units"),
        F.sum(F.when(live, F.col("qty").cast("decimal(20,0)") * F.col("price")).otherwise(0)).alias("gross"),
        F.max(live.cast("int")).alias("is_live"), F.max(F.col("cancelled").cast("int")).alias("is_cancelled"))
    day = per_order.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
        F.sum("gross").alias("gross"), F.sum("is_live").alias("live_orders"),
        F.sum("is_cancelled").alias("cancelled_orders"))
    source = day.select(
        "order_date", F.col("total_orders").cast("bigint"),
        F.col("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.col("units").cast("bigint").alias("total_units_sold"),
        safe_ratio(F.col("gross"), F.col("live_orders"), 4, otherwise=F.lit(0)).cast("decimal(18,4)").alias(
            "avg_order_value"),
        F.col("cancelled_orders").cast("bigint"),
        safe_ratio(F.col("cancelled_orders") * 100, F.col("total_orders"), 3, otherwise=F.lit(0)).cast(
            "decimal(10,3)").alias("cancellation_rate"))
    return upsert(prior, source, ["order_date"])


# -- customer lifetime value -------------------------------------------------

def refresh_customer_value(prior: DataFrame | None, silver: Silver, run_date: dt.date,
                           now: dt.datetime) -> DataFrame:
    mark = _max_or(prior, "last_order_date", FLOOR_DATE)
    current_orders = silver.orders.where("is_current")
    recent = current_orders.where(F.col("order_date") >= F.lit(mark)).select("customer_key").distinct()
    customers = silver.customers.where("is_current").join(recent, "customer_key", "left_semi").select(
        "customer_key", "customer_id", "customer_segment")
    orders = current_orders.select("order_sk", "order_id", "order_date", "customer_key").join(
        customers.select("customer_key"), "customer_key", "left_semi")
    products = silver.products.where("is_current").select("product_key", "cost")
    # Only lines of the selected customers' orders are summed.
    lines = silver.items.select("order_sk", "product_key", "quantity", "line_total").join(
        orders.select("order_sk"), "order_sk", "left_semi").join(products, "product_key", "left")
    per_order = lines.groupBy("order_sk").agg(
        F.sum(F.coalesce("line_total", F.lit(0))).alias("revenue"),
        F.sum(F.coalesce("line_total", F.lit(0)) - F.coalesce("cost", F.lit(0)) * F.coalesce("quantity", F.lit(0))
              ).alias("profit"))
    base = customers.join(orders, "customer_key", "left").join(per_order, "order_sk", "left")
    g = base.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("total_revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).alias("total_profit"),
        F.max("customer_segment").alias("customer_segment"))
    source = g.select(
        "customer_id", "first_order_date", "last_order_date", F.col("total_orders").cast("bigint"),
        F.col("total_revenue").cast("decimal(18,2)"), F.col("total_profit").cast("decimal(18,2)"),
        round_half_up(safe_ratio(F.col("total_revenue"), F.col("total_orders"), 4, otherwise=F.lit(0)), 2).cast(
            "decimal(18,2)").alias("avg_order_value"),
        "customer_segment",
        F.coalesce(F.col("last_order_date") >= F.date_sub(F.lit(run_date), 90), F.lit(False)).alias("is_active"))
    return upsert(prior, source, ["customer_id"], insert_only={"created_timestamp": F.lit(now).cast("timestamp_ntz")})


# -- product performance ------------------------------------------------------

def refresh_product_performance(prior: DataFrame | None, silver: Silver, now: dt.datetime) -> DataFrame:
    mark = _max_or(prior, "last_updated_timestamp", FLOOR_TIMESTAMP)
    impacted = silver.items.where(F.col("processed_timestamp") >= F.lit(mark).cast("timestamp_ntz")).select(
        "product_key").distinct()
    products = silver.products.where("is_current").join(impacted, "product_key", "left_semi").select(
        "product_key", "product_id", "product_name", "category", F.coalesce("cost", F.lit(0)).alias("cost"))
    orders = silver.orders.where("is_current").select("order_sk", "order_id", F.upper("order_status").alias("st"))
    lines = silver.items.select("order_sk", "product_key", F.coalesce("quantity", F.lit(0)).alias("qty"),
                                F.coalesce("line_total", F.lit(0)).alias("lt"))
    base = products.join(lines, "product_key").join(orders, "order_sk")
    counted = F.coalesce(F.col("st") != "CANCELLED", F.lit(False))
    g = base.groupBy("product_id", "product_name", "category").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(F.when(counted, F.col("qty")).otherwise(0)).alias("units"),
        F.sum(F.when(counted, F.col("lt")).otherwise(0)).alias("revenue"),
        F.sum(F.when(counted, F.col("lt") - F.col("cost") * F.col("qty")).otherwise(0)).alias("profit"))
    source = g.select(
        F.col("product_id").cast("string").alias("product_id"), "product_name", "category",
        F.col("total_orders").cast("bigint"), F.col("units").cast("decimal(18,2)").alias("total_units_sold"),
        F.col("revenue").cast("decimal(18,4)").alias("total_revenue"),
        F.col("profit").cast("decimal(18,4)").alias("total_profit"),
        safe_ratio(F.col("profit"), F.col("revenue"), 4).cast("decimal(10,4)").alias("profit_margin"),
        safe_ratio(F.col("revenue"), F.col("units"), 4).cast("decimal(18,4)").alias("avg_price"),
        F.lit(now).cast("timestamp_ntz").alias("last_updated_timestamp"))
    return upsert(prior, source, ["product_id"])


# -- segment trends -----------------------------------------------------------

def _merged_ranges(customers: DataFrame) -> DataFrame:
    """Non-empty validity ranges [from, to) per customer and segment, with
    overlapping or touching ranges merged, so that counting range starts
    and ends counts distinct customers."""
    end = F.coalesce(F.col("effective_to_date"), F.lit(OPEN_END))
    ranges = customers.where(F.col("customer_segment").isNotNull()).select(
        "customer_id", "customer_segment", F.col("effective_from_date").alias("f"), end.alias("t")).where(
        F.col("t") > F.col("f"))
    w = Window.partitionBy("customer_id", "customer_segment").orderBy("f", "t")
    ranges = ranges.withColumn("_reach", F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    ranges = ranges.withColumn("_starts", (F.col("_reach").isNull() | (F.col("f") > F.col("_reach"))).cast("int"))
    ranges = ranges.withColumn("_group", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return ranges.groupBy("customer_id", "customer_segment", "_group").agg(F.min("f").alias("f"),
                                                                           F.max("t").alias("t"))


def refresh_segment_trends(prior: DataFrame | None, silver: Silver, now: dt.datetime,
                           floor: dt.date = SEGMENT_FLOOR) -> DataFrame:
    mark = _max_or(prior, "snapshot_date", floor)
    dates = silver.orders.where(F.col("order_date") > F.lit(mark)).select(F.col("order_date").alias("d")).distinct()
    merged = _merged_ranges(silver.customers)
    deltas = merged.select("customer_segment", F.col("f").alias("day"), F.lit(1).alias("delta")).unionByName(
        merged.where(F.col("t") < F.lit(OPEN_END)).select("customer_segment", F.col("t").alias("day"),
                                                         F.lit(-1).alias("delta")))
    steps = deltas.groupBy("customer_segment", "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("customer_segment").orderBy("day")
    steps = steps.withColumn("active", F.sum("delta").over(w)).withColumn("until", F.lead("day").over(w)).where(
        F.col("active") > 0)
    # Report dates are distinct order dates, bounded by the calendar.
    active = steps.join(F.broadcast(dates), (F.col("day") <= F.col("d"))
                        & (F.col("until").isNull() | (F.col("d") < F.col("until")))).select(
        F.col("d").alias("snapshot_date"), "customer_segment", "active")
    versions = silver.customers.where(F.col("customer_segment").isNotNull() & (
        F.coalesce(F.col("effective_to_date"), F.lit(OPEN_END)) > F.col("effective_from_date")))
    new = versions.select("customer_id", F.col("effective_from_date").alias("snapshot_date"),
                          "customer_segment").distinct().groupBy("snapshot_date", "customer_segment").agg(
        F.count(F.lit(1)).alias("new"))
    spend = silver.orders.where("is_current").where(F.col("order_date") > F.lit(mark)).groupBy(
        "customer_key", "order_date").agg(F.sum("total_amount").alias("amount"))
    valid = versions.select(F.col("customer_key").alias("_ck"), "customer_segment", "effective_from_date",
                            F.coalesce(F.col("effective_to_date"), F.lit(OPEN_END)).alias("_to"))
    revenue = spend.join(valid, (spend.customer_key == valid._ck) & (valid.effective_from_date <= spend.order_date)
                         & (spend.order_date < valid._to)).groupBy(
        F.col("order_date").alias("snapshot_date"), "customer_segment").agg(F.sum("amount").alias("revenue"))
    keys = ["snapshot_date", "customer_segment"]
    out = active.join(new, keys, "left").join(revenue, keys, "left")
    rev = F.coalesce(F.col("revenue"), F.lit(0))
    source = out.select(
        "snapshot_date", "customer_segment", F.col("active").cast("bigint").alias("active_customers"),
        F.coalesce("new", F.lit(0)).cast("bigint").alias("new_customers"),
        F.lit(0).cast("bigint").alias("churned_customers"),
        rev.cast("decimal(18,2)").alias("total_revenue"),
        round_half_up(safe_ratio(rev, F.col("active"), 2, otherwise=F.lit(0)), 2).cast("decimal(18,2)").alias(
            "avg_revenue_per_customer"),
        F.lit(now).cast("timestamp_ntz").alias("created_timestamp"))
    return insert_missing(prior, source, keys)


REFRESH = {
    "gold_daily_sales_summary": lambda prior, silver, run_date, now: refresh_daily_sales(prior, silver),
    "gold_customer_lifetime_value": lambda prior, silver, run_date, now: refresh_customer_value(
        prior, silver, run_date, now),
    "gold_product_performance": lambda prior, silver, run_date, now: refresh_product_performance(prior, silver, now),
    "gold_customer_segment_trends": lambda prior, silver, run_date, now: refresh_segment_trends(prior, silver, now),
}


def refresh_all(prior: dict[str, DataFrame | None], silver: Silver, run_date: dt.date,
                now: dt.datetime) -> dict[str, DataFrame]:
    """Next state of every KPI table after one silver run."""
    return {name: refresh(prior.get(name), silver, run_date, now) for name, refresh in REFRESH.items()}


def gold_clock(run_date: dt.date) -> dt.datetime:
    """The KPI refresh of a run day happens after its silver load."""
    return dt.datetime.combine(run_date, dt.time(7, 0))


def two_step(feeds: Feeds, table: str) -> DataFrame:
    """Build a KPI table from the silver state after the next-to-last run,
    then refresh it once with the state after the last run: the daily
    operation in miniature, over the whole feeds.  Silver is built once;
    the first KPI state is written below the checkpoint folder, as a stored
    table would be."""
    runs = [r[0] or FLOOR_DATE for r in feeds.orders.select(F.to_date("ingestion_timestamp").alias("d")).distinct().orderBy(
        F.col("d").desc()).limit(2).collect()] or [FLOOR_DATE]
    last, previous = runs[0], runs[-1]
    # Segment trends read customers and orders alone; their plan never runs the rest.
    with_lines = table != "gold_customer_segment_trends"
    v = history.all_versions(feeds, materialize=True, store_products=with_lines)
    items = stored_items(feeds, v) if with_lines else loaded_items(feeds, v)
    refresh = REFRESH[table]
    first = materialize(refresh(None, silver_at(v, items, previous), previous, gold_clock(previous)), table)
    return refresh(first, silver_at(v, items, last), last, gold_clock(last))
