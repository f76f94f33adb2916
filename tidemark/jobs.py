"""One function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is the folder holding the feed tables as
``<name>.parquet``.  Each function reads what it needs and returns the
result DataFrame without collecting it.  Parameters that a scheduled run
would pass (a run date, a mark) default to values derived from the data, so
that a job is reproducible on the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import analytics, batch, bronze, gold, history, incremental, quality, records, trends
from tidemark.session import configure, materialize, scratch_dir
from tidemark.sources.feeds import ITEMS, LANDED, ORDERS, PARTNERS, Feeds, read_landed, read_table
from tidemark.sources.landing import FEED_TABLE
from tidemark.streaming import orders as order_streams
from tidemark.streaming.orders import StreamPaths


def _feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    configure(spark)
    return Feeds.load(spark, tables_dir)


def latest_load_date(df: DataFrame) -> dt.date:
    """Date of the latest load in a feed: the default run date."""
    value = df.agg(F.max("ingestion_timestamp")).first()[0]
    return (value or dt.datetime(1900, 1, 1)).date()


def daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue, units, average order value and cancellations per order date."""
    return gold.daily_sales_summary(_feeds(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order span, orders, revenue, profit, average order value, segment and 90-day activity of every known
    customer with a current order."""
    feeds = _feeds(spark, tables_dir)
    return gold.customer_lifetime_value(feeds, latest_load_date(feeds.orders))


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units, revenue, profit, margin and average selling price per product over lines of current
    orders."""
    return gold.product_performance(_feeds(spark, tables_dir))


def product_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of revenue, highest first, within the trimmed, upper-cased category; products without a
    category are left out."""
    return gold.product_rank_in_category(gold.product_performance(_feeds(spark, tables_dir)))


# -- records ----------------------------------------------------------------

def latest_customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently received record of every customer."""
    return records.latest_customer_records(_feeds(spark, tables_dir))


def latest_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently received record of every order, its current state."""
    return records.latest_order_records(_feeds(spark, tables_dir))


def customer_records_since_mark(spark: SparkSession, tables_dir: str,
                                mark: dt.datetime | None = None) -> DataFrame:
    """The increment a history run processes: records loaded strictly after ``mark`` (none given: everything),
    one latest record per customer."""
    return records.customer_records_since_mark(_feeds(spark, tables_dir), mark)


def product_catalog_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Each product's record in force at ``as_of``: greatest ``last_updated`` at or before it, ties to the
    later load, greater file, greater row."""
    feeds = _feeds(spark, tables_dir)
    if as_of is None:
        as_of = feeds.products.agg(F.max("ingestion_timestamp")).first()[0] or dt.datetime(1900, 1, 1)
    return records.product_catalog_as_of(feeds, as_of)


def customer_change_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-detection hash of every received customer record."""
    return records.customer_change_hashes(_feeds(spark, tables_dir))


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross amount and discounted line total of every received line record."""
    return records.line_totals(_feeds(spark, tables_dir))


def order_status_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status lookup key (exact text) and standardized name per current order."""
    return records.order_status_resolution(_feeds(spark, tables_dir))


def order_customer_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each current order's customer; unknown customers map to -1."""
    return records.order_customer_resolution(_feeds(spark, tables_dir))


# -- quality ----------------------------------------------------------------

def negative_amount_orders(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Order records quarantined for a negative total amount; all others pass on.  With ``output_dir`` both
    parts are written there, as ``cleaned`` and ``quarantine``."""
    feeds = _feeds(spark, tables_dir)
    if output_dir:
        quality.write_negative_amount_split(feeds.orders, f"{output_dir}/cleaned", f"{output_dir}/quarantine")
    return quality.negative_amount_orders(feeds)


def orphan_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line records whose order or product was never received."""
    return quality.orphan_order_items(_feeds(spark, tables_dir))


def orders_unknown_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders naming a customer never received, with count and first load."""
    return quality.orders_unknown_customer(_feeds(spark, tables_dir))


def duplicate_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received more than once with identical content."""
    return quality.duplicate_feed_records(_feeds(spark, tables_dir))


def duplicate_keys_in_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys appearing more than once within one load, with the number of distinct contents among them
    (1 means exact repeats)."""
    return quality.duplicate_keys_in_batch(_feeds(spark, tables_dir))


def feed_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULL counts per feed, load and source column."""
    return quality.feed_quality_scorecard(_feeds(spark, tables_dir))


def batch_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, extracts, distinct keys and NULL keys of every load of each feed."""
    return quality.batch_row_counts(_feeds(spark, tables_dir))


def feed_high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load time and latest source time of each feed: the marks that select the next increment."""
    return quality.feed_high_water_marks(_feeds(spark, tables_dir))


def silver_contract_violations(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Received records that would break the silver tables' not-null and length rules, also written to
    ``quarantine_dir`` if given."""
    feeds = _feeds(spark, tables_dir)
    if quarantine_dir:
        quality.write_contract_violations(feeds, quarantine_dir)
    return quality.silver_contract_violations(feeds)


def order_cleansing_gate(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every received order record once, cleaned, with the rules it breaks.  With ``output_dir`` valid records are
    written there as ``clean_orders`` and all others as ``quarantined_orders``."""
    folders = (f"{output_dir}/clean_orders", f"{output_dir}/quarantined_orders") if output_dir else ()
    return quality.order_cleansing_gate(_feeds(spark, tables_dir), *folders)


def customer_email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) held by several customers."""
    return quality.customer_email_conflicts(_feeds(spark, tables_dir))


def out_of_order_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that arrived after a newer record of the same key."""
    return quality.out_of_order_updates(_feeds(spark, tables_dir))


def late_arriving_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates that received records after a later date had been loaded."""
    return quality.late_arriving_order_dates(_feeds(spark, tables_dir))


def order_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose header amount differs from the sum of their line totals (or is NULL)."""
    return quality.order_total_mismatches(_feeds(spark, tables_dir))


# -- analytics --------------------------------------------------------------

def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders, revenue and order share per payment method."""
    return analytics.payment_method_mix(_feeds(spark, tables_dir))


def category_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines, units, revenue and orders per product category over lines of current, non-cancelled
    orders."""
    return analytics.category_monthly_sales(_feeds(spark, tables_dir))


def daily_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders and their amounts per order date and standard status."""
    return analytics.daily_status_counts(_feeds(spark, tables_dir))


def revenue_by_segment_at_order_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per customer segment, each order taking the segment its customer had when the order was
    created."""
    return analytics.revenue_by_segment_at_order_time(_feeds(spark, tables_dir))


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change of every product in source-time order."""
    return analytics.price_change_history(_feeds(spark, tables_dir))


def price_period_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of every period in which a product's list price stayed the same."""
    return analytics.price_period_sales(_feeds(spark, tables_dir))


def segment_transitions_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers moving between segments per month of the change."""
    return analytics.segment_transitions_monthly(_feeds(spark, tables_dir))


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How orders move between standardized statuses over their records."""
    return analytics.order_status_transitions(_feeds(spark, tables_dir))


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ordering customers per order date, estimated with a HyperLogLog++ sketch per date (small,
    mergeable state)."""
    return analytics.approx_daily_distinct_customers(_feeds(spark, tables_dir))


def approx_product_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per product, estimated with HyperLogLog++."""
    return analytics.approx_product_buyers(_feeds(spark, tables_dir))


def item_product_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line priced and costed with the product record valid on its order date (the last record changed on
    or before that day)."""
    return analytics.item_product_as_of(_feeds(spark, tables_dir))


def products_impacted_since_mark(spark: SparkSession, tables_dir: str,
                                 mark: dt.datetime | None = None) -> DataFrame:
    """Products with lines received at or after ``mark``, with counts of new and of all their lines."""
    return analytics.products_impacted_since_mark(_feeds(spark, tables_dir), mark)


def product_history_next_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product history by source change time, each version ending where the next begins."""
    return analytics.product_history_next_start(_feeds(spark, tables_dir))


def customer_history_next_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free customer history by source change time: each version ends where the next begins; arrival order
    does not matter."""
    return analytics.customer_history_next_start(_feeds(spark, tables_dir))


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of customers' first order: how many order again in each later month, and for how much."""
    return analytics.customer_retention_cohorts(_feeds(spark, tables_dir))


def daily_sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each order date's orders and revenue were first reported and how later loads restated them."""
    return analytics.daily_sales_restatements(_feeds(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ordered together, and how much more often than by chance, for recommendations and bundles."""
    return analytics.products_bought_together(_feeds(spark, tables_dir))


def surrogate_key_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense customer keys in order of first load, then customer id; keys of existing customers never change
    when later loads arrive."""
    return analytics.surrogate_key_assignment(_feeds(spark, tables_dir))


def customer_segment_trends(spark: SparkSession, tables_dir: str,
                            floor: dt.date = trends.DEFAULT_FLOOR) -> DataFrame:
    """Per order date after ``floor`` and segment holding a customer that day: active, new and departing
    customers, and that segment's revenue."""
    return trends.customer_segment_trends(_feeds(spark, tables_dir), floor)


# -- silver history ---------------------------------------------------------

def _stored_history(built: DataFrame, set_aside: DataFrame, table: str, feeds: Feeds,
                    warehouse_dir: str | None) -> DataFrame:
    if not warehouse_dir:
        return built
    return batch.store_rebuilt_history(built.sparkSession, built, set_aside, table, batch.Warehouse(warehouse_dir),
                                       latest_load_time(feeds))


def silver_customers_history(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Type-2 customer history: a version per change of the six tracked texts (trimmed, lower-cased); a
    replaced version ends the day before the run that replaced it.  With ``warehouse_dir`` the history
    and the records set aside are stored there."""
    feeds = _feeds(spark, tables_dir)
    built = history.silver_customers_history(feeds)
    return _stored_history(built, history.customer_set_aside(feeds), "customers", feeds, warehouse_dir)


def silver_products_history(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Type-2 product history: a version per change of name or category (case-insensitive), price, cost or
    supplier.  With ``warehouse_dir`` the history
    and the records set aside are stored there."""
    feeds = _feeds(spark, tables_dir)
    built = history.silver_products_history(feeds)
    return _stored_history(built, history.product_set_aside(feeds), "products", feeds, warehouse_dir)


def silver_orders_history(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Type-2 order history: a version per change of date, status, amount or payment method, valid from
    creation time; a replaced version ends at its successor's creation time.  With ``warehouse_dir`` the history
    and the records set aside are stored there."""
    feeds = _feeds(spark, tables_dir)
    built = history.silver_orders_history(feeds)
    return _stored_history(built, history.order_set_aside(feeds), "orders", feeds, warehouse_dir)


def silver_order_items_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only order lines."""
    return history.silver_order_items_load(_feeds(spark, tables_dir))


def silver_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that a run opened or closed in the silver tables, and every order line it stored."""
    return history.silver_change_feed(_feeds(spark, tables_dir))


def customer_changes_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each customer version was opened: new, or which tracked texts changed against the version it
    replaced."""
    return history.customer_changes_by_run(_feeds(spark, tables_dir))


def scd2_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken history: inverted ranges, overlapping pairs, gaps to the next version and keys without exactly
    one current version."""
    # The report reads the history twice (a bound, then the checks): store it once.
    stored = materialize(history.silver_customers_history(_feeds(spark, tables_dir)), "customer-history")
    return history.scd2_integrity_report(stored)


def load_outcome_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and run, how many received records were set aside, superseded, unchanged or opened a version."""
    return history.load_outcome_audit(_feeds(spark, tables_dir))


def customer_type1_upsert(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """One current row per customer after upserting every load in order: first-seen load time, and the load
    time of the last real change of any of the seven source columns.  With ``warehouse_dir`` the table is
    stored there after each load, and a later call only upserts the loads since."""
    feeds = _feeds(spark, tables_dir)
    if warehouse_dir:
        return batch.store_type1_customers(spark, feeds, batch.Warehouse(warehouse_dir))
    return history.customer_type1_upsert(feeds)


# -- landing and bronze -----------------------------------------------------

def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_landed(spark, tables_dir)


def latest_load_time(feeds: Feeds) -> dt.datetime:
    return max((df.agg(F.max("ingestion_timestamp")).first()[0] or dt.datetime(1900, 1, 1))
               for df in feeds.by_table().values())


def next_load_time(feeds: Feeds) -> dt.datetime:
    """Default load time: the morning after the latest load of any feed."""
    return dt.datetime.combine(latest_load_time(feeds).date() + dt.timedelta(days=1), dt.time(6, 0))


def landed_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file: feed, business date, lines, bytes and MD5."""
    return bronze.landed_file_manifest(_landed(spark, tables_dir))


def unloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-named landed extracts whose name is not yet in their feed's table."""
    return bronze.unloaded_files(_landed(spark, tables_dir), _feeds(spark, tables_dir))


def file_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well-named extract: data records, bad records, first bad line and whether it may load."""
    return bronze.file_validation_report(_landed(spark, tables_dir))


def rejected_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new extract of the own and the partners' landing area that the loads reject, with its first bad
    line and the reason; records may span lines."""
    landings = {name: read_landed(spark, tables_dir, name) for name in (LANDED, PARTNERS)}
    return bronze.rejected_file_report(landings, _feeds(spark, tables_dir))


def raw_record_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-record hash of every data line whose field count equals its header's, in well-named extracts."""
    return bronze.raw_record_hashes(_landed(spark, tables_dir))


def _bronze(spark: SparkSession, tables_dir: str, feed: str, now: dt.datetime | None,
            warehouse_dir: str | None) -> DataFrame:
    """With ``warehouse_dir`` the rows are appended to the bronze table there,
    every file is reported and the lines of loaded files are archived."""
    feeds = _feeds(spark, tables_dir)
    landed, now = _landed(spark, tables_dir), now or next_load_time(feeds)
    if warehouse_dir:
        return batch.load_one_feed(spark, landed, feeds, feed, batch.Warehouse(warehouse_dir), now)
    return bronze.bronze_load(landed, feeds, feed, now)


def bronze_orders_load(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                       warehouse_dir: str | None = None) -> DataFrame:
    """Typed bronze rows of every new, well-named orders extract in the landing area.  With
    ``warehouse_dir`` they are appended there, with a report of the files and the archived lines."""
    return _bronze(spark, tables_dir, "orders", now, warehouse_dir)


def bronze_customers_load(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                          warehouse_dir: str | None = None) -> DataFrame:
    """Typed bronze rows of every new, well-named customers extract in the landing area.  With
    ``warehouse_dir`` they are appended there, with a report of the files and the archived lines."""
    return _bronze(spark, tables_dir, "customers", now, warehouse_dir)


def bronze_products_load(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Typed bronze rows of every new, well-named products extract in the landing area.  With
    ``warehouse_dir`` they are appended there, with a report of the files and the archived lines."""
    return _bronze(spark, tables_dir, "products", now, warehouse_dir)


def bronze_order_items_load(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                            warehouse_dir: str | None = None) -> DataFrame:
    """Typed bronze rows of every new, well-named order items extract in the landing area.  With
    ``warehouse_dir`` they are appended there, with a report of the files and the archived lines."""
    return _bronze(spark, tables_dir, "order_items", now, warehouse_dir)


def partner_uploads_load(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                         warehouse_dir: str | None = None) -> DataFrame:
    """Decoded records of every extract in the partners' landing area that may load, records that span lines
    included; a bad file is left out alone.  With ``warehouse_dir`` they are appended to the bronze tables
    there, half an hour after the own extracts unless ``now`` says otherwise."""
    feeds = _feeds(spark, tables_dir)
    uploads = read_landed(spark, tables_dir, PARTNERS)
    if warehouse_dir:
        now = now or next_load_time(feeds) + dt.timedelta(minutes=30)
        for feed in FEED_TABLE:
            batch.load_one_feed(spark, uploads, feeds, feed, batch.Warehouse(warehouse_dir), now)
    return bronze.loadable_records(uploads, feeds)


# -- streams ----------------------------------------------------------------

def _stream_paths(spark: SparkSession, tables_dir: str, table: str, purpose: str) -> StreamPaths:
    root = scratch_dir(spark, purpose)
    # The pattern matches one file as well as a folder of part files.
    return StreamPaths(f"{tables_dir}/{table}.parquet*", f"{root}/checkpoint", f"{root}/table")


def order_status_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order feed into an upserted table of each order's latest state."""
    configure(spark)
    paths = _stream_paths(spark, tables_dir, ORDERS, "order-upsert")
    order_streams.start_order_upsert(spark, paths, read_table(spark, tables_dir, ORDERS).schema)
    return order_streams.order_state_table(spark, paths.sink_dir)


def streaming_daily_order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order feed into record and order counts per order date, late records included."""
    configure(spark)
    paths = _stream_paths(spark, tables_dir, ORDERS, "order-intake")
    order_streams.start_daily_intake(spark, paths, read_table(spark, tables_dir, ORDERS).schema,
                                     updates_dir=paths.sink_dir + "-updates")
    return order_streams.intake_table(spark, paths.sink_dir)


def streaming_item_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the order-line feed into a line table keeping each line's first arrival."""
    configure(spark)
    paths = _stream_paths(spark, tables_dir, ITEMS, "item-dedupe")
    order_streams.start_item_dedupe(spark, paths, read_table(spark, tables_dir, ITEMS).schema)
    return order_streams.item_table(spark, paths.sink_dir)


# -- incremental KPI tables -------------------------------------------------

def gold_daily_sales_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the KPI table from the state after the next-to-last load, then merge the last load."""
    return incremental.two_step(_feeds(spark, tables_dir), "gold_daily_sales_summary")


def gold_customer_value_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the KPI table from the state after the next-to-last load, then merge the last load."""
    return incremental.two_step(_feeds(spark, tables_dir), "gold_customer_lifetime_value")


def gold_product_performance_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the KPI table from the state after the next-to-last load, then merge the last load."""
    return incremental.two_step(_feeds(spark, tables_dir), "gold_product_performance")


def gold_segment_trends_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the KPI table from the state after the next-to-last load, then merge the last load."""
    return incremental.two_step(_feeds(spark, tables_dir), "gold_customer_segment_trends")


# -- end-to-end batch -------------------------------------------------------

def medallion_batch_run(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                        now: dt.datetime | None = None) -> DataFrame:
    """Load the landed extracts as the next batch on top of the tables that
    the last batch left in ``warehouse_dir`` (built from the feeds if there
    are none), and return the row count of every table after the batch."""
    feeds = _feeds(spark, tables_dir)
    warehouse = batch.Warehouse(warehouse_dir or scratch_dir(spark, "warehouse"))
    now = now or next_load_time(feeds)
    state = batch.open_state(spark, warehouse, now) or batch.starting_state(spark, feeds, warehouse)
    return batch.run_batch(spark, read_landed(spark, tables_dir), state, warehouse, now)


def daily_runs_from_stored_tables(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Work off the landed extracts one business day at a time, each day's batch continuing from the tables that
    the one before it stored in ``warehouse_dir``: records loaded, versions opened and closed per batch and table."""
    feeds = _feeds(spark, tables_dir)
    warehouse = batch.Warehouse(warehouse_dir or scratch_dir(spark, "warehouse"))
    return batch.run_waiting_days(spark, read_landed(spark, tables_dir), feeds, warehouse, next_load_time(feeds))


def daily_sales_late_refresh(spark: SparkSession, tables_dir: str, since: dt.datetime | None = None) -> DataFrame:
    """Daily sales of every date touched since ``since`` (default: the
    latest order load)."""
    feeds = _feeds(spark, tables_dir)
    if since is None:
        since = feeds.orders.agg(F.max("ingestion_timestamp")).first()[0] or dt.datetime(1900, 1, 1)
    return gold.daily_sales_late_refresh(feeds, since)


def waiting_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First received records of order lines not loaded into the line table
    because their order has no silver version yet, with the days they have
    waited up to the latest load."""
    feeds = _feeds(spark, tables_dir)
    waiting = batch.waiting_lines(feeds.items, history.silver_order_items_load(feeds))
    latest = latest_load_date(feeds.items)
    return waiting.withColumn("days_waiting", F.datediff(F.lit(latest), F.to_date("ingestion_timestamp")))
