"""Streams give the same final state however the input is split into
files and micro-batches, and across a stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators.latest import first_per_key, latest_per_key, pick_one
from tidemark.streaming import orders as streams
from tidemark.streaming import sinks
from tidemark.streaming.landing import LandingPaths, ledger_table, repeated_files, start_landing_ingest
from tests.compare import spark_rows
from tests.conftest import data_dir


def _split(table_path, folder, parts):
    """Write the table as ``parts`` files, grouped by load time."""
    t = pq.read_table(table_path).sort_by("ingestion_timestamp")
    size = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), name)
        names.append(name)
    return names


def _run_in_two_goes(spark, start, table, parts=4):
    root = tempfile.mkdtemp(prefix="stream-")
    staging, source = os.path.join(root, "staging"), os.path.join(root, "source")
    os.makedirs(staging)
    os.makedirs(source)
    files = _split(f"{data_dir('odd')}/{table}.parquet", staging, parts)
    paths = streams.StreamPaths(source, os.path.join(root, "ck"), os.path.join(root, "sink"))
    schema = spark.read.parquet(files[0]).schema
    for f in files[: parts // 2]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    start(spark, paths, schema)
    for f in files[parts // 2:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    start(spark, paths, schema)
    start(spark, paths, schema)  # nothing new: changes nothing
    return paths


def test_order_upsert_survives_restart(spark):
    paths = _run_in_two_goes(spark, streams.start_order_upsert, "order_feed")
    got = streams.order_state_table(spark, paths.sink_dir)
    orders = spark.read.parquet(f"{data_dir('odd')}/order_feed.parquet")
    latest = latest_per_key(orders, "order_id", "created_at").select(
        "order_id", "order_status", "total_amount", F.col("ingestion_timestamp").alias("last_ingested"))
    counts = orders.where("order_id is not null").groupBy("order_id").count()
    want = latest.join(counts, "order_id").select(*latest.columns, F.col("count").alias("records"))
    assert spark_rows(got) == spark_rows(want)


def test_daily_intake_counts_late_records(spark):
    updates = tempfile.mkdtemp(prefix="intake-updates-")

    def start(spark, paths, schema):
        return streams.start_daily_intake(spark, paths, schema, updates_dir=updates)

    paths = _run_in_two_goes(spark, start, "order_feed")
    got = streams.intake_table(spark, paths.sink_dir)
    # The newest emitted row of each day equals the day's final row.
    emitted = spark.read.parquet(updates)
    newest = pick_one(emitted, ["order_date"], [F.col("batch").desc()]).select(*got.columns)
    assert spark_rows(newest) == spark_rows(got)
    orders = spark.read.parquet(f"{data_dir('odd')}/order_feed.parquet").where("order_date is not null")
    want = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("order_id").alias("orders"),
        F.min("ingestion_timestamp").alias("first_ingested"), F.max("ingestion_timestamp").alias("last_ingested"))
    assert spark_rows(got) == spark_rows(want)


def test_item_dedupe_keeps_first_arrival(spark):
    paths = _run_in_two_goes(spark, streams.start_item_dedupe, "order_item_feed")
    got = streams.item_table(spark, paths.sink_dir)
    items = spark.read.parquet(f"{data_dir('odd')}/order_item_feed.parquet")
    want = first_per_key(items, "order_item_id").select(*streams.ITEM_COLUMNS)
    assert spark_rows(got) == spark_rows(want)


def test_snapshots_replace_the_batches_they_cover(spark, tmp_path, monkeypatch):
    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    table, log = str(tmp_path / "table"), str(tmp_path / "log")
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 3)
    for batch in range(8):
        rows = spark.createDataFrame([(k, batch) for k in range(batch % 3, 5)], schema)
        sinks.compact_if_due(spark, table, schema, batch, ["k"])
        sinks.compact_if_due(spark, log, schema, batch)
        sinks.write_batch(rows, table, batch)
        sinks.write_batch(rows, log, batch)
    found = sinks.read_log(spark, table, schema)
    assert {row.k: row.v for row in sinks.latest_state(found, ["k"]).collect()} == {0: 6, 1: 7, 2: 7, 3: 7, 4: 7}
    # Batches 0 to 5 come from the snapshot; of their rows only the newest are left.
    assert not any("/batch=2/" in name or "upto=2" in name for name in found.inputFiles())
    assert found.where("batch <= 5").count() == 5
    assert sinks.read_log(spark, log, schema).count() == sum(5 - batch % 3 for batch in range(8))


HEADER = "order_id,customer_id,order_date,order_status,total_amount,payment_method,created_at"


def _land(folder, name, lines):
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_landing_stream_loads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    paths = LandingPaths(*(os.path.join(root, p) for p in ("landing", "archive", "bronze", "ledger", "ck")))
    os.makedirs(paths.landing_dir)
    # Extracts made up for the test.
    _land(paths.landing_dir, "orders_source_01_07_2025230000.csv", [HEADER, "1,2,01-07-2025,NEW,1.00,CARD,01-07-2025 10:00"])
    _land(paths.landing_dir, "orders_source_02_07_2025230000.csv", [HEADER, "x,2,02-07-2025,NEW,1.00,CARD,02-07-2025 10:00"])
    _land(paths.landing_dir, "orders_source_bad.csv", [HEADER])
    _land(paths.landing_dir, "orders_source_00_07_2025230000.csv", [HEADER, "3,2,30-06-2025,NEW,1.00,CARD,30-06-2025 10:00"])
    loaded = spark.createDataFrame([("orders", "orders_source_00_07_2025230000.csv")], "feed string, source_file string")
    start_landing_ingest(spark, paths, loaded)
    _land(paths.landing_dir, "orders_source_03_07_2025230000.csv",
          [HEADER, "4,2,03-07-2025,NEW,1.00,CARD,03-07-2025 10:00", "5,2,03-07-2025,NEW,2.00,CARD,03-07-2025 11:00"])
    start_landing_ingest(spark, paths, loaded)
    start_landing_ingest(spark, paths, loaded)
    got = {r.source_file: (r.feed, r.status, r.rows) for r in ledger_table(spark, paths.ledger_dir).collect()}
    assert got == {
        "orders_source_01_07_2025230000.csv": ("orders", "loaded", 1),
        "orders_source_02_07_2025230000.csv": ("orders", "rejected", 0),
        "orders_source_bad.csv": (None, "ignored", 0),
        "orders_source_00_07_2025230000.csv": ("orders", "skipped", 0),
        "orders_source_03_07_2025230000.csv": ("orders", "loaded", 2),
    }
    bronze = spark.read.parquet(os.path.join(paths.bronze_dir, "order_feed"))
    assert sorted(r.order_id for r in bronze.collect()) == [1, 4, 5]
    # Exactly the loaded files are archived; the others stay.
    assert {f for f in os.listdir(paths.archive_dir) if f.endswith(".csv")} == {
        name for name, (_, status, _) in got.items() if status == "loaded"}
    assert {f for f in os.listdir(paths.landing_dir) if f.endswith(".csv")} == {
        name for name, (_, status, _) in got.items() if status != "loaded"}

    # A loaded name sent again is set aside, and the stream goes on.
    _land(paths.landing_dir, "orders_source_01_07_2025230000.csv", [HEADER, "6,2,01-07-2025,NEW,1.00,CARD,01-07-2025 10:00"])
    _land(paths.landing_dir, "orders_source_04_07_2025230000.csv", [HEADER, "7,2,04-07-2025,NEW,1.00,CARD,04-07-2025 10:00"])
    start_landing_ingest(spark, paths, loaded)
    assert sorted(r.order_id for r in spark.read.parquet(os.path.join(paths.bronze_dir, "order_feed")).collect()) == [1, 4, 5, 7]
    assert [r.source_file for r in repeated_files(spark, paths).collect()] == ["orders_source_01_07_2025230000.csv"]
    assert "orders_source_01_07_2025230000.csv" not in os.listdir(paths.landing_dir)
