"""One daily batch, end to end: bronze loads, one silver run, KPI refresh.

Every table is stored as a folder per run, named by the run's clock
(``<layer>/<table>/run=<clock>``), so a day can hold several batches; the
next batch continues from the newest finished run.  History tables are stored in two
parts: ``<table>_closed`` gains the versions each run closes (append only)
and ``<table>_current`` holds the current versions after the run.  A run
can only change current versions, so it reads and rewrites the current part
alone, whose size follows the number of keys, not the length of history.  A step whose folder is already
complete is not redone, so a batch stopped half-way restarts where it
stopped and a rerun of a finished batch changes nothing.  Each step reads
the previous run's folders and writes new ones; nothing is overwritten
while it is being read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import (STATUS_KEYS, UNKNOWN, UNKNOWN_KEY, line_total, open_end_timestamp,
                                            status_key)
from tidemark.operators.contract import enforced
from tidemark.operators.merge import insert_missing
from tidemark.operators.latest import greater_row, pick_one
from tidemark.operators.scd2 import apply_run
from tidemark.plans import history, incremental
from tidemark.plans.bronze import load_records, loaded_names
from tidemark.plans.current import first_lines
from tidemark.plans.incremental import Silver
from tidemark.sources.feeds import FEED_TABLES, Feeds
from tidemark.session import materialize
from tidemark.sources.landing import FEED_TABLE, extract_date, landed_records
from tidemark.streaming.sinks import path_exists

CUSTOMER_TEXTS = history.CUSTOMER_TEXTS
PRODUCT_VALUES = history.PRODUCT_VALUES


def _batch_picks(df: DataFrame, key: str, source_time: str) -> DataFrame:
    order = [F.col("ingestion_timestamp").desc(), F.col(source_time).desc_nulls_last(),
             F.col("source_file").desc_nulls_last()] + greater_row(df)
    return pick_one(df, [key], order)


def customers_run(prior: DataFrame, batch: DataFrame, run_date: dt.date) -> DataFrame:
    """Apply one run's customer records to the customer history."""
    picks = _batch_picks(batch.where(F.col("customer_id").isNotNull() & F.col("last_updated").isNotNull()),
                         "customer_id", "last_updated")
    return apply_run(
        prior, picks, key="customer_id", surrogate="customer_key",
        tracked=history.customer_tracked(), tracked_of_history=history.customer_tracked(),
        close={"effective_to_date": F.date_sub(F.lit(run_date), 1), "is_current": F.lit(False),
               "updated_timestamp": F.col("_pick.ingestion_timestamp")},
        new_version={"customer_key": F.lit(None).cast("bigint"), "customer_id": F.col("customer_id"),
                     **{c: F.col(c) for c in CUSTOMER_TEXTS},
                     "effective_from_date": F.to_date("last_updated"),
                     "effective_to_date": F.lit(None).cast("date"), "is_current": F.lit(True),
                     "created_timestamp": F.col("ingestion_timestamp"), "updated_timestamp": F.lit(None).cast("timestamp_ntz")})


def products_run(prior: DataFrame, batch: DataFrame, run_date: dt.date) -> DataFrame:
    """Apply one run's product records to the product history."""
    picks = _batch_picks(batch.where(F.col("product_id").isNotNull() & F.col("last_updated").isNotNull()),
                         "product_id", "last_updated")
    return apply_run(
        prior, picks, key="product_id", surrogate="product_key",
        tracked=history.product_tracked(), tracked_of_history=history.product_tracked(),
        close={"effective_to_date": F.date_sub(F.lit(run_date), 1), "is_current": F.lit(False),
               "updated_timestamp": F.col("_pick.ingestion_timestamp")},
        new_version={"product_key": F.lit(None).cast("bigint"), "product_id": F.col("product_id"),
                     **{c: F.col(c) for c in PRODUCT_VALUES},
                     "effective_from_date": F.to_date("last_updated"),
                     "effective_to_date": F.lit(None).cast("date"), "is_current": F.lit(True),
                     "created_timestamp": F.col("ingestion_timestamp"), "updated_timestamp": F.lit(None).cast("timestamp_ntz")})


def orders_run(prior: DataFrame, batch: DataFrame, customers: DataFrame) -> DataFrame:
    """Apply one run's order records to the order history, resolving the
    customer against the customer history after the same run."""
    valid = batch.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull()
                        & F.coalesce(F.char_length("order_status") <= history.MAX_STATUS_LENGTH, F.lit(True)))
    picks = _batch_picks(valid, "order_id", "created_at")
    keys = customers.where("is_current").select(F.col("customer_id").alias("_cid"), F.col("customer_key"))
    picks = picks.join(keys, picks.customer_id == keys._cid, "left").drop("_cid").withColumn(
        "customer_key", F.coalesce("customer_key", F.lit(-1).cast("bigint")))
    return apply_run(
        prior, picks, key="order_id", surrogate="order_sk",
        tracked=history.order_tracked(), tracked_of_history=history.order_tracked(),
        close={"effective_to_timestamp": F.col("_pick.created_at"), "is_current": F.lit(False),
               "processed_timestamp": F.col("_pick.ingestion_timestamp")},
        new_version={"order_sk": F.lit(None).cast("bigint"), "order_id": F.col("order_id"),
                     "customer_key": F.col("customer_key"), "order_date": F.col("order_date"),
                     "status_key": status_key(), "order_status": F.col("order_status"),
                     "total_amount": F.col("total_amount"), "payment_method": F.col("payment_method"),
                     "created_at": F.col("created_at"), "effective_from_timestamp": F.col("created_at"),
                     "effective_to_timestamp": open_end_timestamp(), "is_current": F.lit(True),
                     "processed_timestamp": F.col("ingestion_timestamp")})


def waiting_lines(bronze_items: DataFrame, loaded: DataFrame) -> DataFrame:
    """First received records of the lines not loaded yet: their order has
    no version so far.  This small table carries them from run to run."""
    return first_lines(bronze_items).join(loaded.select("order_item_id"), "order_item_id", "left_anti")


def items_run(loaded: DataFrame, batch_items: DataFrame, waiting: DataFrame, orders: DataFrame,
              products: DataFrame, run_date: dt.date, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Lines to insert in this run, and the lines still waiting after it.

    Candidates are this run's line records and the waiting lines; a line
    already loaded is never loaded again.  A candidate whose order now has a
    version is tied to the order's current version and to the product
    version valid on the order date (latest start, then highest key); the
    others keep waiting.  The cost follows the batch and the waiting lines,
    not the size of the line table."""
    received = first_lines(waiting.unionByName(batch_items.select(*waiting.columns)))
    # Line ids mostly grow from day to day: the bounds of this run's ids let the
    # scan skip the stored parts that hold only lower or higher ones.  The ids
    # that are left meet the small batch first, so they need no shuffle.
    low, high = received.agg(F.min("order_item_id"), F.max("order_item_id")).first()
    loaded = loaded.where(F.col("order_item_id").between(F.lit(low).cast("bigint"), F.lit(high).cast("bigint")))
    seen = loaded.select("order_item_id").join(received.select("order_item_id"), "order_item_id", "left_semi")
    candidates = received.join(seen, "order_item_id", "left_anti")
    # The current version of each order; should a key ever hold two, the
    # highest surrogate key (the latest opened) wins.
    current = pick_one(orders.where("is_current"), ["order_id"], [F.col("order_sk").desc()]).select(
        F.col("order_id").alias("_oid"), "order_sk", "order_date")
    # Both results read these few lines, so they are tied to their orders once.
    candidates = materialize(candidates.join(current, candidates.order_id == current._oid, "left"), "received-lines")
    tied = candidates.where(F.col("_oid").isNotNull())
    prod = products.select(F.col("product_id").alias("_pid"), "product_key",
                           F.col("effective_from_date").alias("_from"),
                           F.coalesce("effective_to_date", F.lit("9999-12-31").cast("date")).alias("_to"))
    cand = tied.join(prod, (tied.product_id == prod._pid) & (prod._from <= tied.order_date)
                     & (tied.order_date <= prod._to), "left")
    picked = pick_one(cand, ["order_item_id"], [F.col("_from").desc_nulls_last(),
                                               F.col("product_key").desc_nulls_last()])
    rows = picked.select("order_item_id", "order_sk", "product_key", "quantity", "unit_price", "discount_percent",
                         line_total().alias("line_total"), F.lit(run_date).alias("load_date"),
                         F.lit(now).cast("timestamp_ntz").alias("processed_timestamp"))
    return rows, candidates.where(F.col("_oid").isNull()).select(*received.columns)


RUN_NAME = "%Y%m%d%H%M%S"


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the stored tables."""

    root: str

    def table(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def folder(self, layer: str, table: str, run: dt.datetime) -> str:
        return f"{self.table(layer, table)}/run={run.strftime(RUN_NAME)}"


@dataclass(frozen=True)
class State:
    """The stored tables a batch starts from: the ledger of loaded extracts
    (feed, source_file), the silver tables, the lines waiting for their
    order, the status lookup and the KPI tables."""

    ledger: DataFrame
    silver: Silver
    waiting: DataFrame
    statuses: DataFrame
    gold: dict[str, DataFrame]


def order_status_table(spark: SparkSession, prior: DataFrame | None = None) -> DataFrame:
    """The status lookup table with its fixed members, including the
    unknown member -1; rows already stored are kept."""
    rows = [(UNKNOWN_KEY, UNKNOWN)] + [(key, name) for name, key in STATUS_KEYS.items()]
    seed = spark.createDataFrame(rows, "status_key bigint, status_name string")
    return insert_missing(prior, seed, ["status_key"])


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a complete copy is there; read it back."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def silver_rules(columns: list[str]) -> dict[str, Column]:
    """What no row of a stored silver table may be, by the table's columns:
    keys, validity and audit times are never missing, and a status fits."""
    required = {"customer_key", "customer_id", "product_id", "order_sk", "order_id", "order_item_id", "status_key", "effective_from_date",
                "effective_from_timestamp", "effective_to_timestamp", "is_current", "created_timestamp", "processed_timestamp", "line_total"}
    rules = {f"null {column}": F.col(column).isNull() for column in columns if column in required}
    if "order_status" in columns:
        rules["long order_status"] = F.char_length("order_status") > history.MAX_STATUS_LENGTH
    return rules


def store_history(spark: SparkSession, after: DataFrame, warehouse: Warehouse, table: str,
                  run: dt.datetime) -> DataFrame:
    """Store the outcome of one run over the current versions: the versions
    it closed are appended to the closed part, the rest become the current
    part.  Returns the current part.  Nothing is stored if a row breaks the
    table's rules."""
    after = enforced(after, silver_rules(after.columns))
    _store(spark, after.where(~F.col("is_current")), warehouse.folder("silver", f"{table}_closed", run))
    return _store(spark, after.where(F.col("is_current")), warehouse.folder("silver", f"{table}_current", run))


def store_bronze(spark: SparkSession, rows: DataFrame, files: DataFrame, feed: str, warehouse: Warehouse,
                 now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Append the typed rows of one feed's new extracts to its bronze table and
    report what became of each of the files; returns the new rows and the (feed, source_file) of
    the loaded files."""
    table = FEED_TABLE[feed]
    rows = _store(spark, rows, warehouse.folder("bronze", table, now))
    files = _store(spark, files, warehouse.folder("reports", f"{table}_files", now))
    return rows, files.where(~F.col("rejected")).select(F.lit(feed).alias("feed"), "source_file")


def load_one_feed(spark: SparkSession, landed: DataFrame, feeds: Feeds, feed: str, warehouse: Warehouse,
                  now: dt.datetime) -> DataFrame:
    """Load one feed alone: its rows, file report and archived lines go to
    the warehouse.  Extracts named in the feeds or in an earlier load's
    archive are skipped; a rerun at the same clock changes nothing."""
    archive = f"{FEED_TABLE[feed]}_archive"
    ledger = loaded_names(feeds)
    earlier = [run for run in _runs(spark, warehouse, "landing", archive) if run < now]
    if earlier:
        stored = read_parts(spark, warehouse, "landing", archive, max(earlier))
        ledger = ledger.unionByName(stored.select(F.lit(feed).alias("feed"), "source_file").distinct())
    records = materialize(landed_records(landed), "landed-records")
    result = load_records(records, ledger.where(F.col("feed") == feed), feed, now)
    rows, loaded = store_bronze(spark, result.rows, result.files, feed, warehouse, now)
    _store(spark, landed.join(loaded, "source_file", "left_semi"), warehouse.folder("landing", archive, now))
    return rows


def store_rebuilt_history(spark: SparkSession, history_rows: DataFrame, set_aside: DataFrame, table: str,
                          warehouse: Warehouse, run: dt.datetime) -> DataFrame:
    """Store a history rebuilt from the feeds as it stood after ``run``, and
    the records it set aside; returns the stored history."""
    _store(spark, set_aside, warehouse.folder("reports", f"set_aside_{table}", run))
    return _store(spark, history_rows, warehouse.folder("silver", f"{table}_history", run))


def store_type1_customers(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Keep the one-row-per-customer table up to date, stored after each
    load.  The first call stores the table as it stands after all loads;
    later calls upsert every load that came since, one at a time."""
    table = "customers_type1"
    loads = feeds.customers.select("ingestion_timestamp").distinct()
    stored = _runs(spark, warehouse, "silver", table)
    if not stored:
        last = loads.agg(F.max("ingestion_timestamp")).first()[0] or incremental.gold_clock(incremental.FLOOR_DATE)
        return _store(spark, history.customer_type1_upsert(feeds), warehouse.folder("silver", table, last))
    state = spark.read.parquet(warehouse.folder("silver", table, max(stored)))
    # One value per load, and only those since the last call.
    for (load,) in loads.where(F.col("ingestion_timestamp") > F.lit(max(stored))).orderBy("ingestion_timestamp").collect():
        batch = feeds.customers.where(F.col("ingestion_timestamp") == F.lit(load))
        state = _store(spark, history.type1_apply(state, batch, load), warehouse.folder("silver", table, load))
    return state


def run_batch(spark: SparkSession, landed: DataFrame, state: State, warehouse: Warehouse, now: dt.datetime) -> DataFrame:
    """Run one batch at clock ``now`` on top of ``state``; returns (layer,
    table, rows) of the tables after the batch.  The ledger holds one row per
    file, so skipping loaded files never scans the bronze tables."""
    records = materialize(landed_records(landed), "landed-records")
    results = {feed: load_records(records, state.ledger.where(F.col("feed") == feed), feed, now) for feed in FEED_TABLE}
    loads = {feed: (result.rows, result.files) for feed, result in results.items()}
    new_rows, after = store_batch(spark, landed, loads, state, warehouse, now)
    counts = [("bronze", t, df) for t, df in new_rows.items()] + [
        ("silver", n, df) for n, df in zip(SILVER_TABLES, after.silver)] + [("gold", n, df) for n, df in after.gold.items()]
    frames = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows") for layer, name, df in counts]
    return reduce(lambda a, b: a.unionByName(b), frames)


def store_batch(spark: SparkSession, landed: DataFrame, new: dict[str, tuple[DataFrame, DataFrame]], state: State, warehouse: Warehouse,
                now: dt.datetime) -> tuple[dict[str, DataFrame], State]:
    """Store every table of the batch at clock ``now``, which loads the
    ``new`` extracts of each feed, given as (typed rows, files); returns the new bronze rows
    and the stored tables, from which the next batch can start."""
    run_date, silver = now.date(), state.silver
    # KPI tables are refreshed after the silver tables: the next refresh picks
    # lines processed since this time, not those of this batch again.
    refreshed = now + dt.timedelta(seconds=1)

    def keep(layer: str, table: str, df: DataFrame) -> DataFrame:
        return _store(spark, df, warehouse.folder(layer, table, now))

    loads = [store_bronze(spark, rows, files, feed, warehouse, now) for feed, (rows, files) in new.items()]
    new_rows = {FEED_TABLE[feed]: rows for feed, (rows, _) in zip(new, loads)}
    # Loaded extracts, also those without a record, join the ledger and leave
    # the landing area for the archive.  The ledger comes before any silver
    # table: it shows that a batch has begun.
    loaded_now = keep("bronze", "loaded_files", reduce(lambda a, b: a.unionByName(b), [loaded for _, loaded in loads]))
    batch = Feeds(*[new_rows[t].drop("row_hash") for t in FEED_TABLES])

    customers = store_history(spark, customers_run(current(silver.customers), batch.customers, run_date), warehouse, "silver_customers", now)
    orders = store_history(spark, orders_run(current(silver.orders), batch.orders, customers), warehouse, "silver_orders", now)
    store_history(spark, products_run(current(silver.products), batch.products, run_date), warehouse, "silver_products", now)
    keep("landing", "archive", landed.join(loaded_now.select("source_file"), "source_file", "left_semi"))
    keep("landing", "waiting", landed.join(loaded_now.select("source_file"), "source_file", "left_anti"))
    # Records the silver rules set aside, reported per run.
    keep("reports", "set_aside_customers", history.customer_set_aside(batch))
    keep("reports", "set_aside_products", history.product_set_aside(batch))
    keep("reports", "set_aside_orders", history.order_set_aside(batch))
    statuses = keep("silver", "order_status", order_status_table(spark, state.statuses))
    products = read_history(spark, warehouse, "silver_products", now)
    new_items, still_waiting = items_run(silver.items, batch.items, state.waiting, orders, products, run_date, now)
    keep("silver", "silver_order_items", enforced(new_items, silver_rules(new_items.columns)))
    waiting = keep("silver", "waiting_order_lines", still_waiting)

    after = read_silver(spark, warehouse, now)
    gold = {name: keep("gold", name, refresh(state.gold.get(name), after, run_date, refreshed)) for name, refresh in incremental.REFRESH.items()}
    # The outcome comes last: it shows that the batch is complete.
    keep("reports", OUTCOME, run_outcome(spark, state, new_rows, warehouse, now))
    return new_rows, State(read_parts(spark, warehouse, "bronze", "loaded_files", now), after, waiting, statuses, gold)


OUTCOME = "run_outcome"
OUTCOME_COLUMNS = "run_date date, table_name string, records bigint, opened bigint, closed bigint"


def run_outcome(spark: SparkSession, before: State, new_rows: dict[str, DataFrame], warehouse: Warehouse,
                now: dt.datetime) -> DataFrame:
    """Per silver table, the records a run loaded and the versions it opened
    and closed; order lines are only ever added."""
    def stored(table: str) -> DataFrame:
        return spark.read.parquet(warehouse.folder("silver", table, now))

    tables = {("records", feed): new_rows[table] for feed, table in FEED_TABLE.items()}
    for feed, silver_table, prior in zip(HISTORY_FEEDS, SILVER_TABLES, before.silver):
        tables |= {("closed", feed): stored(f"{silver_table}_closed"), ("current", feed): stored(f"{silver_table}_current"), ("prior", feed): current(prior)}
    tables["lines", "order_items"] = stored(SILVER_TABLES[3])
    # All tables are counted in one job.
    names = list(tables)
    parts = reduce(lambda a, b: a.union(b), [df.select(F.lit(k).alias("part")) for k, df in enumerate(tables.values())])
    counts = dict.fromkeys(names, 0) | {names[part]: rows for part, rows in parts.groupBy("part").count().collect()}
    rows = [(now.date(), feed, counts["records", feed], counts["current", feed] + counts["closed", feed] - counts["prior", feed], counts["closed", feed])
            for feed in HISTORY_FEEDS]
    rows.append((now.date(), "order_items", counts["records", "order_items"], counts["lines", "order_items"], 0))
    return spark.createDataFrame(rows, OUTCOME_COLUMNS)


def run_waiting_days(spark: SparkSession, landed: DataFrame, feeds: Feeds, warehouse: Warehouse,
                     first: dt.datetime) -> DataFrame:
    """Work off the landing area one business day at a time: one batch per
    date that an acceptable extract carries in its name, the first at clock
    ``first`` and each later one a day after, continuing from the tables that
    the batch before it stored.  Extracts without a valid date wait.  Returns
    the outcome of every batch."""
    day_of_file = extract_date(F.col("source_file")).alias("_day")
    dated = landed.select("*", day_of_file).where(F.col("_day").isNotNull())
    # The landing area is decoded, checked and typed once for all days.  A name
    # carries its date, so no day loads a file of another.
    records = materialize(landed_records(dated), "landed-records")
    state = open_state(spark, warehouse, first) or starting_state(spark, feeds, warehouse)
    loads = {}
    for feed in FEED_TABLE:
        result = load_records(records, state.ledger.where(F.col("feed") == feed), feed, first)
        loads[feed] = (materialize(result.rows.select("*", day_of_file), "typed-records"), materialize(result.files.select("*", day_of_file), "checked-files"))
    accepted = reduce(lambda a, b: a.unionByName(b), [files for _, files in loads.values()]).where(~F.col("rejected"))
    # One value per business day.
    days = sorted(r[0] for r in accepted.select("_day").distinct().collect())
    finished = _runs(spark, warehouse, "reports", OUTCOME)
    for n, day in enumerate(days):
        now = first + dt.timedelta(days=n)
        if now in finished:
            state = None
            continue
        of_day = F.col("_day") == F.lit(day)
        new = {feed: (rows.where(of_day).drop("_day").withColumn("ingestion_timestamp", F.lit(now).cast("timestamp_ntz")),
                      files.where(of_day).drop("_day")) for feed, (rows, files) in loads.items()}
        _, state = store_batch(spark, dated.where(of_day).drop("_day"), new, state or open_state(spark, warehouse, now), warehouse, now)
    return read_parts(spark, warehouse, "reports", OUTCOME, first + dt.timedelta(days=len(days)))


SILVER_TABLES = ["silver_customers", "silver_products", "silver_orders", "silver_order_items"]
HISTORY_FEEDS = ["customers", "products", "orders"]


def read_parts(spark: SparkSession, warehouse: Warehouse, layer: str, table: str, run: dt.datetime) -> DataFrame:
    """An append-only table: the parts written by every run up to ``run``."""
    return spark.read.parquet(warehouse.table(layer, table)).where(
        F.col("run") <= int(run.strftime(RUN_NAME))).drop("run")


def read_history(spark: SparkSession, warehouse: Warehouse, table: str, run: dt.datetime) -> DataFrame:
    """A whole history table after ``run``: closed and current versions."""
    return read_parts(spark, warehouse, "silver", f"{table}_closed", run).unionByName(
        spark.read.parquet(warehouse.folder("silver", f"{table}_current", run)))


def read_silver(spark: SparkSession, warehouse: Warehouse, run: dt.datetime) -> Silver:
    histories = [read_history(spark, warehouse, table, run) for table in SILVER_TABLES[:3]]
    return Silver(*histories, read_parts(spark, warehouse, "silver", "silver_order_items", run))


def read_state(spark: SparkSession, warehouse: Warehouse, run: dt.datetime) -> State:
    """All tables as ``run`` left them."""
    def latest(layer: str, table: str) -> DataFrame:
        return spark.read.parquet(warehouse.folder(layer, table, run))

    return State(read_parts(spark, warehouse, "bronze", "loaded_files", run), read_silver(spark, warehouse, run),
                 latest("silver", "waiting_order_lines"), latest("silver", "order_status"),
                 {name: latest("gold", name) for name in incremental.REFRESH})


def _runs(spark: SparkSession, warehouse: Warehouse, layer: str, table: str) -> set[dt.datetime]:
    """Clocks of the runs that stored a complete copy of a table."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{warehouse.table(layer, table)}/run=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return {dt.datetime.strptime(mark.getPath().getParent().getName(), f"run={RUN_NAME}") for mark in found or []}


def open_state(spark: SparkSession, warehouse: Warehouse, now: dt.datetime) -> State | None:
    """The tables that the last run before ``now`` left, or None if there was
    none.  A batch that stopped half-way has to be finished first, under its
    own clock: parts of it are stored already."""
    finished = _runs(spark, warehouse, "reports", OUTCOME)
    stopped = _runs(spark, warehouse, "bronze", "loaded_files") - finished - {now}
    if stopped:
        raise RuntimeError(f"finish the batch of {min(stopped)} first")
    earlier = [run for run in finished if run < now]
    return read_state(spark, warehouse, max(earlier)) if earlier else None


def current(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def starting_state(spark: SparkSession, feeds: Feeds, warehouse: Warehouse) -> State:
    """Store every table as it stands after all loaded feed records, as if a
    batch had just ended, and read them back."""
    last = feeds.orders.agg(F.max(F.to_date("ingestion_timestamp"))).first()[0] or incremental.FLOOR_DATE
    run = incremental.gold_clock(last)
    built = incremental.silver_as_of(feeds)
    for table, df in zip(SILVER_TABLES, (built.customers, built.products, built.orders)):
        store_history(spark, df, warehouse, table, run)
    items = _store(spark, built.items, warehouse.folder("silver", "silver_order_items", run))
    _store(spark, waiting_lines(feeds.items, items), warehouse.folder("silver", "waiting_order_lines", run))
    _store(spark, order_status_table(spark), warehouse.folder("silver", "order_status", run))
    _store(spark, loaded_names(feeds), warehouse.folder("bronze", "loaded_files", run))
    silver = read_silver(spark, warehouse, run)
    for name, refresh in incremental.REFRESH.items():
        _store(spark, refresh(None, silver, last, run), warehouse.folder("gold", name, run))
    _store(spark, spark.createDataFrame([], OUTCOME_COLUMNS), warehouse.folder("reports", OUTCOME, run))
    return read_state(spark, warehouse, run)
