"""Business analytics over the feeds: monthly mixes, point-in-time pricing
and segments, change histories, transitions and approximate reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import (UNKNOWN, default_payment_method, empty_mark, is_cancelled, line_total, month_start,
                                            norm_text, safe_ratio, standard_status,
                                            upper_trim)
from tidemark.operators.as_of import as_of_join, hot_keys
from tidemark.operators.keys import sequence_keys
from tidemark.operators.latest import greater_row, pick_one
from tidemark.plans.current import current_orders, first_lines, latest_products
from tidemark.session import materialize
from tidemark.sources.feeds import Feeds

# Base-2 logarithm of the number of sketch registers.
SKETCH_SIZE = 14


def payment_method_mix(feeds: Feeds) -> DataFrame:
    """Monthly orders, revenue and order share per payment method."""
    cur = current_orders(feeds.orders).where(F.col("order_date").isNotNull())
    per = cur.select(month_start("order_date").alias("month"), default_payment_method().alias("method"),
                     F.when(~is_cancelled(), F.coalesce(F.col("total_amount"), F.lit(0))).alias("live_amount"))
    g = per.groupBy("month", "method").agg(F.count(F.lit(1)).alias("orders"),
                                           F.coalesce(F.sum("live_amount"), F.lit(0)).alias("revenue"))
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return g.select("month", "method", F.col("orders").cast("bigint"),
                    F.col("revenue").cast("decimal(18,2)"),
                    safe_ratio(F.col("orders"), month_total, 4).cast("decimal(10,4)").alias("order_share"))


def category_monthly_sales(feeds: Feeds) -> DataFrame:
    """Monthly lines, units, revenue and orders per product category over
    lines of current, non-cancelled orders."""
    cur = current_orders(feeds.orders).where(F.col("order_date").isNotNull() & ~is_cancelled()).select(
        "order_id", month_start("order_date").alias("month"))
    lines = first_lines(feeds.items).join(cur, "order_id")
    # Pre-aggregate per (month, product, order) before the category lookup.
    per = lines.groupBy("month", "product_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("units"),
        F.sum(line_total()).alias("revenue"))
    cats = latest_products(feeds.products).select("product_id", upper_trim("category").alias("category"))
    per = per.join(cats, "product_id", "left").withColumn("category", F.coalesce("category", F.lit(UNKNOWN)))
    g = per.groupBy("month", "category").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
        F.count_distinct("order_id").alias("orders"))
    return g.select("month", "category", F.col("lines").cast("bigint"), F.col("units").cast("bigint"),
                    F.col("revenue").cast("decimal(18,2)"), F.col("orders").cast("bigint"))


def daily_status_counts(feeds: Feeds) -> DataFrame:
    """Current orders and their amounts per order date and standard status."""
    cur = current_orders(feeds.orders).where(F.col("order_date").isNotNull())
    g = cur.groupBy("order_date", standard_status().alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("amount"))
    return g.select("order_date", "status", F.col("orders").cast("bigint"), F.col("amount").cast("decimal(18,2)"))


def revenue_by_segment_at_order_time(feeds: Feeds) -> DataFrame:
    """Monthly revenue per customer segment, each order taking the segment
    its customer had when the order was created."""
    cur = current_orders(feeds.orders).where(
        F.col("order_date").isNotNull() & F.col("created_at").isNotNull() & ~is_cancelled()).select(
        "order_id", "customer_id", "order_date", "created_at", "total_amount")
    # Customer records as intervals of source time: each order meets the one
    # record in force at its creation, so a customer with many records and
    # many orders yields one row per order, not one per pair.
    rows = feeds.customers.where(F.col("customer_id").isNotNull() & F.col("last_updated").isNotNull())
    kept = _one_per_source_time(rows, "customer_id")
    w = Window.partitionBy("customer_id").orderBy("last_updated")
    iv = kept.select(F.col("customer_id").alias("_cid"), F.col("last_updated").alias("_from"),
                     F.lead("last_updated").over(w).alias("_until"),
                     upper_trim("customer_segment").alias("segment"))
    cond = ((cur.customer_id == iv._cid) & (iv._from <= cur.created_at)
            & (iv._until.isNull() | (cur.created_at < iv._until)))
    picked = cur.join(iv, cond, "left").withColumn("segment", F.coalesce("segment", F.lit(UNKNOWN)))
    g = picked.groupBy(month_start("order_date").alias("month"), "segment").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("revenue"))
    return g.select("month", "segment", F.col("orders").cast("bigint"), F.col("customers").cast("bigint"),
                    F.col("revenue").cast("decimal(18,2)"))


def _one_per_source_time(df: DataFrame, key: str) -> DataFrame:
    """One record per (key, last_updated): later load, greater file, greater row."""
    order = [F.col("ingestion_timestamp").desc(), F.col("source_file").desc_nulls_last()] + greater_row(df)
    return pick_one(df, [key, "last_updated"], order)


def price_change_history(feeds: Feeds) -> DataFrame:
    """Every price change of every product in source-time order."""
    p = feeds.products
    rows = p.where(F.col("product_id").isNotNull() & F.col("last_updated").isNotNull() & F.col("price").isNotNull())
    kept = _one_per_source_time(rows, "product_id")
    w = Window.partitionBy("product_id").orderBy("last_updated")
    kept = kept.withColumn("old_price", F.lag("price").over(w))
    changes = kept.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price")))
    pct = safe_ratio((F.col("price") - F.col("old_price")) * 100, F.col("old_price"), 2)
    return changes.select("product_id", F.col("last_updated").alias("changed_at"), "old_price",
                          F.col("price").alias("new_price"), pct.cast("decimal(10,2)").alias("change_pct"))


def price_period_sales(feeds: Feeds) -> DataFrame:
    """Lines, units and revenue of every period in which a product's list price
    stayed the same, and units per day.

    An order counts for the period in which it was created.  A product's last
    period ends with the latest order that is counted anywhere."""
    p = feeds.products.where(F.col("last_updated").isNotNull() & F.col("price").isNotNull() & F.col("product_id").isNotNull())
    in_turn = Window.partitionBy("product_id").orderBy("last_updated")
    starts = _one_per_source_time(p, "product_id").withColumn("_old", F.lag("price").over(in_turn)).where(
        F.col("_old").isNull() | (F.col("_old") != F.col("price")))
    periods = starts.select("product_id", F.col("last_updated").alias("period_from"), F.lead("last_updated").over(in_turn).alias("period_to"), "price")
    cur = current_orders(feeds.orders).where(F.col("order_date").isNotNull() & ~is_cancelled()).select("order_id", "created_at")
    lines = first_lines(feeds.items).join(cur, "order_id").select("product_id", "created_at", "quantity", line_total().alias("line_total"))
    placed = as_of_join(lines, periods, "product_id", F.col("created_at"), [F.col("period_from")], hot_keys(feeds.items, "product_id"))
    sales = placed.groupBy("product_id", F.col("version.period_from").alias("period_from")).agg(
        F.count("*").alias("lines"), F.sum(F.coalesce("quantity", F.lit(0))).alias("units"), F.sum("line_total").alias("revenue"))
    micros = [F.unix_micros(F.col(column).cast("timestamp")) for column in ("period_from", "_until")]
    days = (micros[1] - micros[0]) / F.lit(86_400_000_000)
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    found = periods.join(sales, ["product_id", "period_from"], "left")
    return found.withColumn("_until", F.coalesce("period_to", lines.agg(F.max("created_at")).scalar())).select(
        "product_id", "period_from", "period_to", "price", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), units.alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"), F.when(days > 0, units / days).alias("units_per_day"))


def segment_transitions_monthly(feeds: Feeds) -> DataFrame:
    """Customers moving between segments per month of the change."""
    c = feeds.customers
    rows = c.where(F.col("customer_id").isNotNull() & F.col("last_updated").isNotNull()
                   & F.col("customer_segment").isNotNull())
    kept = _one_per_source_time(rows, "customer_id").withColumn("segment", upper_trim("customer_segment"))
    w = Window.partitionBy("customer_id").orderBy("last_updated")
    kept = kept.withColumn("from_segment", F.lag("segment").over(w))
    moves = kept.where(F.col("from_segment").isNotNull() & (F.col("from_segment") != F.col("segment")))
    g = moves.groupBy(month_start("last_updated").alias("month"), "from_segment",
                      F.col("segment").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers"))
    return g.select("month", "from_segment", "to_segment", F.col("transitions").cast("bigint"),
                    F.col("customers").cast("bigint"))


def order_status_transitions(feeds: Feeds) -> DataFrame:
    """How orders move between standardized statuses over their records.

    Records are ordered by load, then creation time, file and row.  The
    sequence is cut by load: moves inside one load come from a window over
    (order, load), and moves between loads from one summary row per (order,
    load) holding its first and last status.  An order with very many
    records is thus spread over its loads instead of one task."""
    o = feeds.orders
    rows = o.where(F.col("order_id").isNotNull()).withColumn("status", standard_status())
    within = ["created_at", "source_file"] + o.columns
    forward = [F.col(c).asc_nulls_first() for c in within]
    backward = [F.col(c).desc_nulls_last() for c in within]
    per_load = Window.partitionBy("order_id", "ingestion_timestamp")
    rows = (rows.withColumn("_prev", F.lag("status").over(per_load.orderBy(*forward)))
            .withColumn("_first", F.row_number().over(per_load.orderBy(*forward)) == 1)
            .withColumn("_last", F.row_number().over(per_load.orderBy(*backward)) == 1))
    inside = rows.where(F.col("_prev").isNotNull()).select("order_id", F.col("_prev").alias("from_status"),
                                                           F.col("status").alias("to_status"))
    ends = rows.where(F.col("_first") | F.col("_last")).groupBy("order_id", "ingestion_timestamp").agg(
        F.max(F.when(F.col("_first"), F.col("status"))).alias("first_status"),
        F.max(F.when(F.col("_last"), F.col("status"))).alias("last_status"))
    ends = ends.withColumn("from_status", F.lag("last_status").over(
        Window.partitionBy("order_id").orderBy("ingestion_timestamp")))
    across = ends.where(F.col("from_status").isNotNull()).select(
        "order_id", "from_status", F.col("first_status").alias("to_status"))
    moves = inside.unionByName(across).where(F.col("from_status") != F.col("to_status"))
    g = moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"))
    return g.select("from_status", "to_status", F.col("transitions").cast("bigint"), F.col("orders").cast("bigint"))


def approx_daily_distinct_customers(feeds: Feeds) -> DataFrame:
    """Distinct ordering customers per order date, estimated with a
    HyperLogLog sketch per date (small, mergeable state)."""
    rows = feeds.orders.where(F.col("order_date").isNotNull())
    return rows.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_SIZE)).cast("double").alias("approx_customers"))


def approx_product_buyers(feeds: Feeds) -> DataFrame:
    """Distinct customers per product, estimated with HyperLogLog.  The
    sketch is partially aggregated before the shuffle, so the best-selling
    product costs one small sketch per task."""
    buyers = feeds.orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id").distinct()
    lines = feeds.items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    pairs = lines.join(buyers, "order_id")
    return pairs.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_SIZE)).cast("double").alias("approx_buyers"))


def item_product_as_of(feeds: Feeds) -> DataFrame:
    """Each line priced and costed with the product record valid on its
    order date (the last record changed on or before that day)."""
    cur = current_orders(feeds.orders).select("order_id", "order_date")
    lines = first_lines(feeds.items).join(cur, "order_id").select(
        "order_item_id", "order_id", "product_id", "order_date", "quantity", line_total().alias("line_total"))
    versions = _one_per_source_time(feeds.products.where(F.col("last_updated").isNotNull()), "product_id").select(
        "product_id", F.to_date("last_updated").alias("changed_on"), "last_updated", "price", "cost")
    # The best seller is on a tenth of all lines.
    joined = as_of_join(lines, versions, "product_id", F.col("order_date"), [F.col("changed_on"), F.col("last_updated")],
                        hot_keys(feeds.items, "product_id"))
    price, cost = F.col("version.price"), F.col("version.cost")
    profit = (F.col("line_total") - cost * F.col("quantity")).cast("decimal(18,2)")
    return joined.select("order_item_id", "order_id", "product_id", "order_date", price.alias("price_at_order"),
                         cost.alias("cost_at_order"), "line_total", profit.alias("line_profit"))


def products_impacted_since_mark(feeds: Feeds, mark: dt.datetime | None) -> DataFrame:
    """Products with lines received at or after ``mark``, with counts of new
    and of all their lines."""
    m = empty_mark() if mark is None else F.lit(mark).cast("timestamp_ntz")
    lines = first_lines(feeds.items).where(F.col("product_id").isNotNull())
    g = lines.groupBy("product_id").agg(
        F.sum(F.when(F.col("ingestion_timestamp") >= m, 1).otherwise(0)).alias("new_lines"),
        F.count(F.lit(1)).alias("all_lines"))
    return g.where(F.col("new_lines") > 0).select("product_id", F.col("new_lines").cast("bigint"),
                                                  F.col("all_lines").cast("bigint"))


def customer_tracked(prefix: str = "") -> list:
    return [norm_text(prefix + t) for t in ("first_name", "last_name", "email", "city", "country",
                                             "customer_segment")]


def _history_by_source_time(records: DataFrame, key: str, tracked: list[Column], columns: list[str]) -> DataFrame:
    """Gap-free history by source change time: each version ends where the
    next begins; arrival order does not matter."""
    rows = records.where(F.col(key).isNotNull() & F.col("last_updated").isNotNull())
    kept = _one_per_source_time(rows, key).withColumn("_t", F.struct(*tracked))
    w = Window.partitionBy(key).orderBy("last_updated")
    kept = kept.withColumn("_prev", F.lag("_t").over(w))
    versions = kept.where(~F.col("_t").eqNullSafe(F.col("_prev")))
    versions = versions.withColumn("valid_to", F.lead("last_updated").over(w))
    return versions.select(key, *columns, F.col("last_updated").alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def customer_history_next_start(feeds: Feeds) -> DataFrame:
    """Customer history by source change time; edits of case or surrounding
    spaces open no version."""
    return _history_by_source_time(feeds.customers, "customer_id", customer_tracked(), [
        "first_name", "last_name", "email", "city", "country", "customer_segment"])


def product_history_next_start(feeds: Feeds) -> DataFrame:
    """Product history by source change time; edits of case or surrounding
    spaces open no version."""
    texts = [F.coalesce(F.lower(F.trim(name)), F.lit("")).alias(name) for name in ("product_name", "category")]
    return _history_by_source_time(feeds.products, "product_id", [*texts, F.col("price"), F.col("cost"), F.col("supplier_id")], [
        "product_name", "category", "price", "cost", "supplier_id"])


def surrogate_key_assignment(feeds: Feeds) -> DataFrame:
    """Dense customer keys in order of first load, then customer id; keys of
    existing customers never change when later loads arrive."""
    firsts = feeds.customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("ingestion_timestamp").alias("first_loaded"))
    return sequence_keys(firsts, "first_loaded", "customer_id", "customer_key").select(
        "customer_id", "first_loaded", "customer_key")


def customer_retention_cohorts(feeds: Feeds) -> DataFrame:
    """Per month of customers' first order and months since then: how many
    of them ordered again, how often and for how much."""
    orders = current_orders(feeds.orders).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & ~is_cancelled())
    # One row per customer and month before any window, so that an account
    # with many orders is as small as any other.
    monthly = orders.groupBy("customer_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.coalesce("total_amount", F.lit(0))).alias("revenue"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = monthly.groupBy("cohort_month", _months_between("cohort_month", "month").alias("first_month")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))

    # From here on there is at most one row per pair of calendar months.
    last_month = F.max(F.add_months("cohort_month", F.col("first_month"))).over(Window.partitionBy(F.lit(0)))
    cohort = Window.partitionBy("cohort_month").orderBy("first_month")
    cells = cells.withColumn("last_month", last_month).select(
        "*", F.first("active").over(cohort).alias("cohort_customers"),
        F.coalesce(F.lead("first_month").over(cohort) - 1,
                   _months_between("cohort_month", "last_month")).alias("until_month"))
    # A cell also stands for the months without orders that follow it.
    spread = cells.withColumn("months_since", F.explode(F.sequence("first_month", "until_month")))

    def here(value: str) -> Column:
        return F.when(F.col("months_since") == F.col("first_month"), F.col(value)).otherwise(0)

    return spread.select(
        "cohort_month", "months_since", "cohort_customers", here("active").alias("active_customers"),
        here("orders").alias("orders"), here("revenue").cast("decimal(18,2)").alias("revenue"),
        safe_ratio(here("active"), F.col("cohort_customers"), 4).cast("decimal(10,4)").alias("retention"))


def _months_between(start: str, end: str) -> Column:
    """Whole months from one first day of a month to another."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def daily_sales_restatements(feeds: Feeds) -> DataFrame:
    """Every load that changed an order date's orders or revenue, with the
    figures after it and the change.

    A load replaces an order's state, which takes the old state's amount from
    its date and adds the new one's to its own; the sums of these movements
    per date and load are the changes, and their running sums the figures."""
    states = pick_one(feeds.orders.where(F.col("order_id").isNotNull()), ["order_id", "ingestion_timestamp"],
                      [F.col("created_at").desc_nulls_last(), F.col("source_file").desc()] + greater_row(feeds.orders))
    counted = F.when(F.col("order_date").isNotNull() & ~is_cancelled(), F.struct(
        "order_date", F.coalesce("total_amount", F.lit(0).cast("decimal(10,2)")).alias("amount")))
    states = states.select("order_id", "ingestion_timestamp", counted.alias("new"))
    replaced = F.lag("new").over(Window.partitionBy("order_id").orderBy("ingestion_timestamp"))
    moves = states.withColumn("old", replaced).where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "ingestion_timestamp", F.inline(F.array(
            F.struct(F.col("new.order_date").alias("order_date"), F.lit(1).alias("n"), F.col("new.amount").alias("amount")),
            F.struct(F.col("old.order_date").alias("order_date"), F.lit(-1).alias("n"), (-F.col("old.amount")).alias("amount")))))
    changes = moves.where(F.col("order_date").isNotNull()).groupBy("order_date", "ingestion_timestamp").agg(
        F.sum("n").alias("order_change"), F.sum("amount").alias("revenue_change"))
    changes = changes.where((F.col("order_change") != 0) | (F.col("revenue_change") != 0))
    # At most one row per load and order date.
    loads = Window.partitionBy("order_date").orderBy("ingestion_timestamp")
    return changes.select(
        "order_date", "ingestion_timestamp", F.row_number().over(loads).cast("bigint").alias("revision"),
        F.sum("order_change").over(loads).alias("orders"),
        F.sum("revenue_change").over(loads).cast("decimal(18,2)").alias("revenue"),
        F.col("revenue_change").cast("decimal(18,2)"))


def products_bought_together(feeds: Feeds) -> DataFrame:
    """Pairs of products found in the same order, with how much more often
    than by chance (lift)."""
    lines = feeds.items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    # Read four times below, so it is stored once.
    baskets = materialize(lines.select("order_id", "product_id").distinct(), "baskets")
    first = baskets.select("order_id", F.col("product_id").alias("product_a"))
    second = baskets.select("order_id", F.col("product_id").alias("product_b"))
    # The join is keyed by order; pairs are counted in each task before they
    # are shuffled, and meet the product counts only as one row per pair.
    pairs = first.join(second, "order_id").where(F.col("product_a") < F.col("product_b")).groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    n_baskets = baskets.agg(F.count_distinct("order_id")).first()[0]
    return pairs.join(bought.toDF("product_a", "orders_a"), "product_a").join(
        bought.toDF("product_b", "orders_b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.lit(float(n_baskets))
         / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
