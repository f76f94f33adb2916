"""Silver tables: type-2 history of customers, products and orders, the
insert-only order line table, and reports over the customer history.

Every daily load is one run, dated by its ingestion date.  The ``*_history``
functions rebuild the history of all runs at once (see
``tidemark.operators.scd2``); ``tidemark.plans.batch`` applies one run at a
time to stored tables with the same rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import (line_total, norm_text, open_end_timestamp, status_key)
from tidemark.operators.latest import greater_row, pick_one
from tidemark.operators.scd2 import assign_keys, replay_versions
from tidemark.plans.current import first_lines
from tidemark.session import materialize as stored
from tidemark.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feeds

CUSTOMER_TEXTS = ["first_name", "last_name", "email", "city", "country", "customer_segment"]
PRODUCT_VALUES = ["product_name", "category", "price", "cost", "supplier_id"]
ORDER_VALUES = ["order_date", "order_status", "total_amount", "payment_method"]
MAX_STATUS_LENGTH = 20


def customer_tracked() -> list[Column]:
    return [norm_text(t) for t in CUSTOMER_TEXTS]


def product_tracked() -> list[Column]:
    return [norm_text("product_name"), norm_text("category"), F.col("price"), F.col("cost"), F.col("supplier_id")]


def order_tracked() -> list[Column]:
    return [F.col(c) for c in ORDER_VALUES]


def _run_picks(df: DataFrame, key: str, source_time: str) -> DataFrame:
    """Per key and run date, the run's latest record: later load time, later
    source time (NULL lowest), greater file, greater row."""
    order = [F.col("ingestion_timestamp").desc(), F.col(source_time).desc_nulls_last(),
             F.col("source_file").desc_nulls_last()] + greater_row(df)
    runs = df.withColumn("run_date", F.to_date("ingestion_timestamp"))
    return pick_one(runs, [key, "run_date"], order)


def _is_dated(key: str) -> Column:
    """Whether a history run can use a customer or product record: it has an
    id and a change time."""
    return F.col(key).isNotNull() & F.col("last_updated").isNotNull()


def _is_usable_order() -> Column:
    """Whether a history run can use an order record: it has an id, a
    creation time and a status that fits the silver column."""
    return (F.col("order_id").isNotNull() & F.col("created_at").isNotNull()
            & F.coalesce(F.char_length("order_status") <= MAX_STATUS_LENGTH, F.lit(True)))


def customer_set_aside(feeds: Feeds) -> DataFrame:
    """Customer records a history run cannot use (no id or no change time)."""
    return feeds.customers.where(~_is_dated("customer_id"))


def _followed(versions: DataFrame, key: str) -> DataFrame:
    """Add ``_next_loaded``, when the record was loaded that replaced a
    version."""
    return versions.withColumn("_next_loaded", F.lead("ingestion_timestamp").over(Window.partitionBy(key).orderBy("run_date")))


def _opened_customers(feeds: Feeds) -> DataFrame:
    picks = _run_picks(feeds.customers.where(_is_dated("customer_id")), "customer_id", "last_updated")
    return replay_versions(picks, "customer_id", "run_date", customer_tracked())


def customer_versions(feeds: Feeds) -> DataFrame:
    """All customer versions with their opening run and the next one's."""
    return assign_keys(_followed(_opened_customers(feeds), "customer_id"), "run_date", "customer_id", "customer_key")


def _date_history() -> list[Column]:
    return [F.to_date("last_updated").alias("effective_from_date"),
            F.date_sub(F.col("_next_run"), 1).alias("effective_to_date"),
            F.col("_next_run").isNull().alias("is_current")]


def dimension_times() -> list[Column]:
    """When the load ran that opened a stored customer or product version, and
    when the one ran that replaced it."""
    return [F.col("ingestion_timestamp").alias("created_timestamp"), F.col("_next_loaded").alias("updated_timestamp")]


def order_times() -> list[Column]:
    """When the load ran that last opened or closed a stored order version."""
    return [F.coalesce("_next_loaded", "ingestion_timestamp").alias("processed_timestamp")]


def silver_customers_history(feeds: Feeds) -> DataFrame:
    """Type-2 customer history: a version per change of the six tracked
    texts (trimmed, lower-cased); a replaced version ends the day before
    the run that replaced it."""
    return customers_table(customer_versions(feeds))


def customers_table(v: DataFrame, *times: Column) -> DataFrame:
    return v.select("customer_key", "customer_id", *CUSTOMER_TEXTS, *_date_history(), *times)


def product_set_aside(feeds: Feeds) -> DataFrame:
    """Product records a history run cannot use (no id or no change time)."""
    return feeds.products.where(~_is_dated("product_id"))


def _opened_products(feeds: Feeds) -> DataFrame:
    picks = _run_picks(feeds.products.where(_is_dated("product_id")), "product_id", "last_updated")
    return replay_versions(picks, "product_id", "run_date", product_tracked())


def product_versions(feeds: Feeds) -> DataFrame:
    return assign_keys(_followed(_opened_products(feeds), "product_id"), "run_date", "product_id", "product_key")


def silver_products_history(feeds: Feeds) -> DataFrame:
    """Type-2 product history: a version per change of name or category
    (case-insensitive), price, cost or supplier."""
    return products_table(product_versions(feeds))


def products_table(v: DataFrame, *times: Column) -> DataFrame:
    return v.select("product_key", "product_id", *PRODUCT_VALUES, *_date_history(), *times)


def order_set_aside(feeds: Feeds) -> DataFrame:
    """Order records breaking the silver rules (no id, no creation time, or
    a status longer than the silver column)."""
    return feeds.orders.where(~_is_usable_order())


def _opened_orders(feeds: Feeds) -> DataFrame:
    # A run reads every record loaded so far, but only an order with records
    # in this run's load can get a new latest record, so the latest record of
    # each (order, run) is enough.
    picks = _run_picks(feeds.orders.where(_is_usable_order()), "order_id", "created_at")
    return replay_versions(picks, "order_id", "run_date", order_tracked())


def order_versions(feeds: Feeds, customers: DataFrame | None = None) -> DataFrame:
    """Order versions with run dates, resolved customer and status keys.
    ``customers`` are the customer versions (built from the feeds if not
    given)."""
    versions = _followed(_opened_orders(feeds), "order_id").withColumn("_next_created", F.lead("created_at").over(
        Window.partitionBy("order_id").orderBy("run_date")))
    # Customer key current after the same day's customer run: an equi-join
    # on the customer with a run-range condition; each order version meets
    # at most one customer version.
    customers = customer_versions(feeds) if customers is None else customers
    cust = customers.select(
        F.col("customer_id").alias("_cid"), F.col("customer_key"), F.col("run_date").alias("_from_run"),
        F.col("_next_run").alias("_to_run"))
    cond = ((versions.customer_id == cust._cid) & (cust._from_run <= versions.run_date)
            & (cust._to_run.isNull() | (versions.run_date < cust._to_run)))
    resolved = versions.join(cust, cond, "left").withColumn(
        "customer_key", F.coalesce(F.col("customer_key"), F.lit(-1).cast("bigint")))
    return assign_keys(resolved, "run_date", "order_id", "order_sk")


@dataclass(frozen=True)
class Versions:
    """Versions of customers, products and orders with their run dates."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame


def all_versions(feeds: Feeds, materialize: bool = False, store_products: bool = True) -> Versions:
    """Build every version table once.  With ``materialize`` each is
    written below the cluster's checkpoint folder and read back, so that
    callers using a table several times do not rebuild it; callers that do
    not read products can leave those out."""
    def keep(df: DataFrame, purpose: str) -> DataFrame:
        return stored(df, purpose) if materialize else df

    customers = keep(customer_versions(feeds), "customer-versions")
    products = product_versions(feeds)
    if store_products:
        products = keep(products, "product-versions")
    orders = keep(order_versions(feeds, customers), "order-versions")
    return Versions(customers, products, orders)


def silver_orders_history(feeds: Feeds) -> DataFrame:
    """Type-2 order history: a version per change of date, status, amount
    or payment method, valid from creation time; a replaced version ends at
    its successor's creation time."""
    return orders_table(order_versions(feeds))


def orders_table(v: DataFrame, *times: Column) -> DataFrame:
    return v.select(
        "order_sk", "order_id", "customer_key", "order_date", status_key().alias("status_key"),
        "order_status", "total_amount", "payment_method", "created_at",
        F.col("created_at").alias("effective_from_timestamp"),
        F.coalesce(F.col("_next_created"), open_end_timestamp()).alias("effective_to_timestamp"),
        F.col("_next_run").isNull().alias("is_current"), *times)


def silver_order_items_load(feeds: Feeds) -> DataFrame:
    """Insert-only order lines.  Each line is loaded once, at the first run
    at which both the line and a version of its order exist (lines that
    arrive before their order wait for it), and is tied to the order version
    current after that run and to the product version valid on the order
    date as the product history stood then (latest start wins)."""
    v = all_versions(feeds)
    return order_items(feeds.items, v.orders, v.products)


def order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines tied to order and product versions (see
    ``silver_order_items_load``)."""
    lines = first_lines(items).withColumn("_line_run", F.to_date("ingestion_timestamp"))
    ov = orders.select("order_id", "order_sk", "order_date", F.col("run_date").alias("_o_from"),
                       F.col("_next_run").alias("_o_to"))
    # Each line meets the few versions of its order; the window below is
    # clustered by the join key, so it needs no further shuffle.
    cand = lines.join(ov, "order_id")
    per_line = Window.partitionBy("order_id", "order_item_id")
    cand = cand.withColumn("load_date", F.greatest("_line_run", F.min("_o_from").over(per_line)))
    tied = cand.where((F.col("_o_from") <= F.col("load_date"))
                      & (F.col("_o_to").isNull() | (F.col("load_date") < F.col("_o_to"))))

    prod = products.select(
        F.col("product_id").alias("_pid"), "product_key", F.to_date("last_updated").alias("_p_from"),
        F.col("run_date").alias("_p_run"), F.col("_next_run").alias("_p_next"))
    # As the history stood at the load run: opened by then, and either still
    # open then or closed (the day before its successor's run) after the date.
    pcond = ((tied.product_id == prod._pid) & (prod._p_run <= tied.load_date) & (prod._p_from <= tied.order_date)
             & (prod._p_next.isNull() | (prod._p_next > tied.load_date)
                | (tied.order_date <= F.date_sub(prod._p_next, 1))))
    cand = tied.join(prod, pcond, "left")
    picked = pick_one(cand, ["order_item_id"], [F.col("_p_from").desc_nulls_last(),
                                               F.col("product_key").desc_nulls_last()])
    return picked.select("order_item_id", "order_sk", "product_key", "quantity", "unit_price", "discount_percent",
                         line_total().alias("line_total"), "load_date")


def silver_change_feed(feeds: Feeds) -> DataFrame:
    """What every run changed in the silver tables: a row for each version it
    opened, for each version it closed, and for each order line it stored."""
    v = all_versions(feeds, materialize=True)
    opened_and_closed = F.explode(F.array(*[F.struct(F.lit(change).alias("change"), F.col(run).alias("changed_on")) for change, run in (
        ("opened", "run_date"), ("closed", "_next_run"))]))
    changes = [versions.select(F.lit(table).alias("table_name"), F.col(surrogate).alias("version_key"), opened_and_closed.alias("_change"), F.col(key).alias("business_id")).select(
        "table_name", "version_key", "_change.*", "business_id").where(F.col("changed_on").isNotNull()) for table, versions, surrogate, key in (
            ("customers", v.customers, "customer_key", "customer_id"), ("products", v.products, "product_key", "product_id"), ("orders", v.orders, "order_sk", "order_id"))]
    # A line is stored as soon as one of its rows names an order with a version.
    known = v.orders.groupBy("order_id").agg(F.min("run_date").alias("known_from"))
    received = feeds.items.where(F.col("order_item_id").isNotNull()).groupBy("order_item_id", "order_id").agg(
        F.min(F.to_date("ingestion_timestamp")).alias("received"))
    lines = received.join(known, "order_id").groupBy("order_item_id").agg(F.min(F.greatest("received", "known_from")).alias("changed_on"))
    changes.append(lines.select(F.lit("order_items").alias("table_name"), F.col("order_item_id").alias("version_key"), F.lit("opened").alias("change"),
                                "changed_on", F.col("order_item_id").alias("business_id")))
    return reduce(lambda a, b: a.unionByName(b), changes)


def customer_changes_by_run(feeds: Feeds) -> DataFrame:
    """Why each customer version was opened: new, or which tracked texts
    changed against the version it replaced."""
    v = customer_versions(feeds)
    changed = F.filter(F.array(*[
        F.when(~F.col("_tracked")[f"t{i}"].eqNullSafe(F.col("_prev_tracked")[f"t{i}"]), F.lit(name))
        for i, name in enumerate(CUSTOMER_TEXTS)]), lambda x: x.isNotNull())
    is_new = F.col("_prev_tracked").isNull()
    return v.select("run_date", "customer_id",
                    F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("change_kind"),
                    F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_fields"))


OPEN_END_DATE = "9999-12-31"


def scd2_integrity_report(history: DataFrame, key: str = "customer_id", surrogate: str = "customer_key",
                          bucket_days: int = 32) -> DataFrame:
    """Broken history: inverted ranges, overlapping pairs, gaps to the next
    version and keys without exactly one current version.

    Overlapping pairs are found by a join on (key, time bucket): each
    non-empty range is listed under the buckets it covers (open ends are
    clipped to the latest start, past which no overlap can begin) and a pair
    is reported only in the bucket where its overlap begins.  A key's
    versions therefore never all meet each other, only those sharing time.
    """
    h = history.select(key, surrogate, "effective_from_date",
                       F.coalesce("effective_to_date", F.lit(OPEN_END_DATE).cast("date")).alias("_to"),
                       "is_current")
    inverted = h.where(F.col("_to") < F.col("effective_from_date")).select(
        key, surrogate, F.lit("inverted").alias("finding"), F.lit(None).cast("bigint").alias("other_key"))

    w = Window.partitionBy(key).orderBy(surrogate)
    nxt = h.withColumn("_next_key", F.lead(surrogate).over(w)).withColumn(
        "_next_from", F.lead("effective_from_date").over(w))
    gap = nxt.where(F.datediff("_next_from", "_to") > 1).select(
        key, surrogate, F.lit("gap").alias("finding"), F.col("_next_key").alias("other_key"))

    latest_start = h.agg(F.max("effective_from_date")).first()[0]
    def bucket(c):
        return F.floor(F.datediff(c, F.lit("1970-01-01").cast("date")) / F.lit(bucket_days))

    ranges = h.where(F.col("_to") >= F.col("effective_from_date"))
    if latest_start is not None:
        ranges = ranges.withColumn("_end", F.least("_to", F.lit(latest_start)))
    else:
        ranges = ranges.withColumn("_end", F.col("_to"))
    ranges = ranges.withColumn("_bucket", F.explode(F.sequence(bucket("effective_from_date"), bucket("_end"))))
    a = ranges.select(key, "_bucket", F.col(surrogate).alias("_k1"), F.col("effective_from_date").alias("_f1"),
                      F.col("_to").alias("_t1"))
    b = ranges.select(key, "_bucket", F.col(surrogate).alias("_k2"), F.col("effective_from_date").alias("_f2"),
                      F.col("_to").alias("_t2"))
    pairs = a.join(b, [key, "_bucket"]).where(
        (F.col("_k1") > F.col("_k2")) & (F.col("_f1") <= F.col("_t2")) & (F.col("_f2") <= F.col("_t1"))
        & (bucket(F.greatest("_f1", "_f2")) == F.col("_bucket")))
    overlap = pairs.select(key, F.col("_k1").alias(surrogate), F.lit("overlap").alias("finding"),
                           F.col("_k2").alias("other_key"))

    counts = h.groupBy(key).agg(F.sum(F.when(F.col("is_current"), 1).otherwise(0)).alias("_n"))
    current = counts.where(F.col("_n") != 1).select(
        key, F.lit(None).cast("bigint").alias(surrogate), F.lit("current_count").alias("finding"),
        F.lit(None).cast("bigint").alias("other_key"))
    return inverted.unionByName(overlap).unionByName(gap).unionByName(current)


TYPE1_SOURCE = ["first_name", "last_name", "email", "city", "country", "customer_segment", "last_updated"]


def type1_apply(prior: DataFrame | None, load: DataFrame, load_time) -> DataFrame:
    """Upsert one load into the one-row-per-customer table: new customers
    are inserted with the load time as ``created_timestamp``; existing ones
    take the load's values, and ``updated_timestamp`` becomes the load time
    when any value really changed."""
    rows = load.where(F.col("customer_id").isNotNull())
    order = [F.col("last_updated").desc_nulls_last(), F.col("source_file").desc_nulls_last()] + greater_row(load)
    picks = pick_one(rows, ["customer_id"], order).select("customer_id", *TYPE1_SOURCE)
    at = F.lit(load_time).cast("timestamp_ntz")
    if prior is None:
        return picks.select("*", at.alias("created_timestamp"), F.lit(None).cast("timestamp_ntz").alias(
            "updated_timestamp"))
    old = prior.select("customer_id", F.struct(*TYPE1_SOURCE).alias("_old"), "created_timestamp",
                       "updated_timestamp")
    touched = picks.join(old, "customer_id", "left")
    changed = F.col("_old").isNotNull() & ~F.struct(*TYPE1_SOURCE).eqNullSafe(F.col("_old"))
    touched = touched.select(
        "customer_id", *TYPE1_SOURCE, F.coalesce("created_timestamp", at).alias("created_timestamp"),
        F.when(changed, at).otherwise(F.col("updated_timestamp")).alias("updated_timestamp"))
    untouched = prior.join(picks.select("customer_id"), "customer_id", "left_anti")
    return untouched.unionByName(touched)


def customer_type1_upsert(feeds: Feeds) -> DataFrame:
    """One current row per customer after upserting every load in order:
    first-seen load time, and the load time of the last real change of any
    of the seven source columns."""
    c = feeds.customers.where(F.col("customer_id").isNotNull())
    order = [F.col("last_updated").desc_nulls_last(), F.col("source_file").desc_nulls_last()] + greater_row(
        feeds.customers)
    picks = pick_one(c, ["customer_id", "ingestion_timestamp"], order)
    source = ["first_name", "last_name", "email", "city", "country", "customer_segment", "last_updated"]
    w = Window.partitionBy("customer_id").orderBy("ingestion_timestamp")
    picks = picks.withColumn("_v", F.struct(*source)).withColumn("_prev", F.lag("_v").over(w))
    picks = picks.withColumn("_changed", F.col("_prev").isNotNull() & ~F.col("_v").eqNullSafe(F.col("_prev")))
    whole = Window.partitionBy("customer_id")
    picks = picks.withColumn("created_timestamp", F.min("ingestion_timestamp").over(whole)).withColumn(
        "updated_timestamp", F.max(F.when(F.col("_changed"), F.col("ingestion_timestamp"))).over(whole)).withColumn(
        "_last", F.max("ingestion_timestamp").over(whole))
    final = picks.where(F.col("ingestion_timestamp") == F.col("_last"))
    return final.select("customer_id", *source, "created_timestamp", "updated_timestamp")


def load_outcome_audit(feeds: Feeds) -> DataFrame:
    """What became of the records of every run: set aside, superseded by
    another record of the same key, unchanged, or opening a version.

    A run keeps one record per usable key, so counting keys gives the kept
    records, and the versions opened per run split those in two."""
    audited = [(CUSTOMERS, feeds.customers, "customer_id", _is_dated("customer_id"), _opened_customers(feeds)),
               (PRODUCTS, feeds.products, "product_id", _is_dated("product_id"), _opened_products(feeds)),
               (ORDERS, feeds.orders, "order_id", _is_usable_order(), _opened_orders(feeds))]
    reports = []
    for feed, received, key, usable, opened in audited:
        per_run = received.groupBy(F.to_date("ingestion_timestamp").alias("run_date")).agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(~usable).alias("set_aside"),
            F.count_distinct(F.when(usable, F.col(key))).alias("kept"))
        opened = opened.groupBy("run_date").agg(F.count(F.lit(1)).alias("opened"))
        n_opened = F.coalesce("opened", F.lit(0).cast("bigint"))
        reports.append(per_run.join(opened, "run_date", "left").select(
            F.lit(feed).alias("feed"), "run_date", "received", "set_aside",
            (F.col("received") - F.col("set_aside") - F.col("kept")).alias("superseded"),
            n_opened.alias("opened"), (F.col("kept") - n_opened).alias("unchanged")))
    return reduce(lambda a, b: a.unionByName(b), reports)
