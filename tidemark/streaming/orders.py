"""Streams over the order and order-line feeds.

The sources are folders that receive Parquet files of feed records (for
instance one file per load).  Each job keeps its progress and its state in
a checkpoint folder, so a restart after a stop resumes exactly where the
last committed micro-batch ended, and replays an interrupted batch into the
same sink folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tidemark.streaming.sinks import compact_if_due, latest_state, read_log, write_batch

# Keyed state can outgrow memory at scale; RocksDB keeps it on local disk
# and checkpoints it with each micro-batch.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream reads from and keeps its checkpoint and its sink."""

    source_dir: str
    checkpoint_dir: str
    sink_dir: str
    file_glob: str = "*.parquet"
    files_per_trigger: int = 1


def read_stream(spark: SparkSession, paths: StreamPaths, schema: StructType) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", paths.file_glob)
            .option("maxFilesPerTrigger", paths.files_per_trigger)
            .parquet(paths.source_dir))


def _run(query_writer, paths: StreamPaths, once: bool):
    writer = query_writer.option("checkpointLocation", paths.checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def _latest_struct(schema: StructType, first: list[str]) -> Column:
    """Struct whose maximum is the latest record: the ``first`` columns,
    then the whole row, each greater first with NULL lowest."""
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(first)],
                    *[F.col(c) for c in schema.names])


# -- order_status_stream_upsert ---------------------------------------------

ORDER_STATE_SCHEMA = StructType([
    StructField("order_id", LongType()), StructField("order_status", StringType()),
    StructField("total_amount", DecimalType(10, 2)), StructField("last_ingested", TimestampNTZType()),
    StructField("records", LongType())])


def order_state_stream(orders: DataFrame) -> DataFrame:
    """Per order: its latest record (later load, later creation time,
    greater file, greater row) and the number of records received."""
    latest = _latest_struct(orders.schema, ["ingestion_timestamp", "created_at", "source_file"])
    return orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(latest).alias("latest"), F.count(F.lit(1)).alias("records"))


def _order_state_rows(df: DataFrame) -> DataFrame:
    return df.select("order_id", F.col("latest.order_status").alias("order_status"),
                     F.col("latest.total_amount").alias("total_amount"),
                     F.col("latest.ingestion_timestamp").alias("last_ingested"),
                     F.col("records").cast("bigint").alias("records"))


def start_order_upsert(spark: SparkSession, paths: StreamPaths, schema: StructType, once: bool = True):
    """Upsert each micro-batch's changed orders into the order state table."""
    _use_rocksdb(spark)
    agg = order_state_stream(read_stream(spark, paths, schema))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        compact_if_due(spark, paths.sink_dir, ORDER_STATE_SCHEMA, batch_id, ["order_id"])
        write_batch(_order_state_rows(batch), paths.sink_dir, batch_id)

    return _run(agg.writeStream.outputMode("update").foreachBatch(upsert), paths, once)


def order_state_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_state(read_log(spark, sink_dir, ORDER_STATE_SCHEMA), ["order_id"])


# -- streaming_daily_order_intake -------------------------------------------

def intake_stream(orders: DataFrame) -> DataFrame:
    """Per (order date, order): records and first/last load time.  Keeping
    the order in the key makes the distinct count exact and mergeable."""
    return orders.where(F.col("order_date").isNotNull()).groupBy("order_date", "order_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"))


INTAKE_SCHEMA = StructType([
    StructField("order_date", DateType()), StructField("order_id", LongType()), StructField("records", LongType()),
    StructField("first_ingested", TimestampNTZType()), StructField("last_ingested", TimestampNTZType())])
# The state is stored in a folder per month of the order date.
STORED_INTAKE = StructType([*INTAKE_SCHEMA.fields, StructField("month", StringType())])


def month_of(date: str) -> Column:
    return F.date_format(date, "yyyy-MM")


def daily_intake(pairs: DataFrame) -> DataFrame:
    """Day rows from the (date, order) state."""
    return pairs.groupBy("order_date").agg(
        F.sum("records").cast("bigint").alias("records"), F.count("order_id").cast("bigint").alias("orders"),
        F.min("first_ingested").alias("first_ingested"), F.max("last_ingested").alias("last_ingested"))


def start_daily_intake(spark: SparkSession, paths: StreamPaths, schema: StructType, once: bool = True,
                       updates_dir: str | None = None):
    """Maintain (date, order) state; after each micro-batch, emit the
    updated rows of the days it touched to ``updates_dir``."""
    _use_rocksdb(spark)
    agg = intake_stream(read_stream(spark, paths, schema))

    def sink(batch: DataFrame, batch_id: int) -> None:
        compact_if_due(spark, paths.sink_dir, STORED_INTAKE, batch_id, ["order_date", "order_id"], ["month"])
        write_batch(batch.select(*INTAKE_SCHEMA.names, month_of("order_date").alias("month")), paths.sink_dir, batch_id, partition_by=["month"])
        if updates_dir:
            # The days a batch touches are bounded by the calendar; only the
            # folders of their months are read.
            days = [r[0] for r in batch.select("order_date").distinct().collect()]
            months = sorted({f"{day:%Y-%m}" for day in days})
            log = read_log(spark, paths.sink_dir, STORED_INTAKE).where(F.col("month").isin(months) & F.col("order_date").isin(days))
            write_batch(daily_intake(latest_state(log, ["order_date", "order_id"])), updates_dir, batch_id)

    return _run(agg.writeStream.outputMode("update").foreachBatch(sink), paths, once)


def intake_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    state = latest_state(read_log(spark, sink_dir, STORED_INTAKE), ["order_date", "order_id"])
    return daily_intake(state)


# -- streaming_item_dedupe --------------------------------------------------

ITEM_SCHEMA = StructType([
    StructField("order_item_id", LongType()), StructField("order_id", LongType()),
    StructField("product_id", LongType()), StructField("quantity", LongType()),
    StructField("unit_price", DecimalType(10, 2)), StructField("discount_percent", DecimalType(5, 2)),
    StructField("ingestion_timestamp", TimestampNTZType())])
ITEM_COLUMNS = ITEM_SCHEMA.names


def first_arrival_stream(items: DataFrame) -> DataFrame:
    """Per line: the first arrival (earliest load, then greater file, then
    greater row).  The earliest load time is negated so that one maximum
    expresses the whole order."""
    first = F.struct((-F.unix_micros(F.col("ingestion_timestamp").cast("timestamp"))).alias("_o0"),
                     F.col("source_file").alias("_o1"), *[F.col(c) for c in items.schema.names])
    return items.where(F.col("order_item_id").isNotNull()).groupBy("order_item_id").agg(F.max(first).alias("first"))


def start_item_dedupe(spark: SparkSession, paths: StreamPaths, schema: StructType, once: bool = True):
    """Append each line's first arrival to the line table; a later copy only
    writes again if it is an earlier arrival (a split load)."""
    _use_rocksdb(spark)
    agg = first_arrival_stream(read_stream(spark, paths, schema))

    def sink(batch: DataFrame, batch_id: int) -> None:
        compact_if_due(spark, paths.sink_dir, ITEM_SCHEMA, batch_id, ["order_item_id"])
        write_batch(batch.select(*[F.col(f"first.{c}").alias(c) for c in ITEM_COLUMNS]), paths.sink_dir, batch_id)

    return _run(agg.writeStream.outputMode("update").foreachBatch(sink), paths, once)


def item_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    return latest_state(read_log(spark, sink_dir, ITEM_SCHEMA), ["order_item_id"])
