"""The landing area as a file stream.

Extracts arrive as CSV files in a landing folder.  Each micro-batch takes
new files, decides per file whether it is ignored (name outside the
pattern), skipped (name already loaded, or already seen by this stream),
rejected (a bad record) or loaded, appends loaded rows to the feed's bronze
table, and records the decision in a ledger.  Loaded files move to the
archive folder once their batch is committed; all others stay where they
are.  The checkpoint makes a restart neither repeat nor miss a file.

Files are read in byte ranges, so an extract may have any size.  A file
that arrives under the name of an archived one is set aside in the archive's
``repeated`` folder, whose listing is the report of such files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.operators.latest import pick_one
from tidemark.plans.bronze import load_records
from tidemark.session import file_system
from tidemark.sources.landing import FEED_TABLE, LAYOUT, feed_of, landed_records, numbered_lines, text_lines
from tidemark.streaming.sinks import compact_if_due, read_log, write_batch

LEDGER_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("feed", StringType()), StructField("status", StringType()),
    StructField("rows", LongType()), StructField("first_bad_line", LongType())])

REPEATED = "repeated"


@dataclass(frozen=True)
class LandingPaths:
    landing_dir: str
    archive_dir: str
    bronze_dir: str
    ledger_dir: str
    checkpoint_dir: str
    files_per_trigger: int = 64


def process_files(landed: DataFrame, records: DataFrame, known: DataFrame,
                  now: dt.datetime) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Ledger rows and bronze rows per feed table for one set of new files,
    given as lines and as decoded records.  ``known`` holds (feed, source_file)
    of names already loaded or seen."""
    names = landed.select("source_file").distinct().withColumn("feed", feed_of(F.col("source_file")))
    seen = names.join(known, ["feed", "source_file"], "left_semi")
    fresh = records.join(seen.select("source_file"), "source_file", "left_anti")
    ledgers = [names.where(F.col("feed").isNull()).select(
        "source_file", "feed", F.lit("ignored").alias("status"), F.lit(0).cast("bigint").alias("rows"),
        F.lit(None).cast("bigint").alias("first_bad_line")),
        seen.select("source_file", "feed", F.lit("skipped").alias("status"), F.lit(0).cast("bigint").alias("rows"),
                    F.lit(None).cast("bigint").alias("first_bad_line"))]
    rows = {}
    nothing_loaded = fresh.limit(0).select("source_file")
    for feed in LAYOUT:
        result = load_records(fresh, nothing_loaded, feed, now)
        rows[FEED_TABLE[feed]] = result.rows
        ledgers.append(result.files.select(
            "source_file", F.lit(feed).alias("feed"),
            F.when(F.col("rejected"), F.lit("rejected")).otherwise(F.lit("loaded")).alias("status"),
            F.when(F.col("rejected"), F.lit(0)).otherwise(F.col("rows")).cast("bigint").alias("rows"),
            F.col("first_bad_line").cast("bigint")))
    return reduce(lambda a, b: a.unionByName(b), ledgers), rows


def start_landing_ingest(spark: SparkSession, paths: LandingPaths, loaded: DataFrame, once: bool = True):
    """Start the stream.  ``loaded`` holds (feed, source_file) of extracts
    already in the bronze tables before the stream started."""
    files = text_lines(spark.readStream.option("maxFilesPerTrigger", paths.files_per_trigger), paths.landing_dir)

    # Names already loaded: one row per extract, far smaller than the
    # tables, so it is computed once and cached for every micro-batch.
    loaded = loaded.select("feed", "source_file").distinct().cache()

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # A batch begins only after all earlier ones are committed.
        compact_if_due(spark, paths.ledger_dir, LEDGER_SCHEMA, batch_id)
        archive_loaded(spark, paths, batch_id)
        ledger = read_log(spark, paths.ledger_dir, LEDGER_SCHEMA).where(F.col("batch") < batch_id)
        known = loaded.unionByName(ledger.where(F.col("feed").isNotNull()).select("feed", "source_file"))
        now = dt.datetime.now().replace(microsecond=0)
        # The batch's records feed four loads and the ledger; read the files once.
        landed = numbered_lines(batch).persist()
        records = landed_records(landed).persist()
        try:
            entries, rows = process_files(landed, records, known, now)
            for table, df in rows.items():
                write_batch(df, f"{paths.bronze_dir.rstrip('/')}/{table}", batch_id)
            write_batch(entries, paths.ledger_dir, batch_id)
        finally:
            records.unpersist()
            landed.unpersist()

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", paths.checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="5 minutes")
    q = writer.start()
    if once:
        q.awaitTermination()
        archive_loaded(spark, paths)
    return q


def archive_loaded(spark: SparkSession, paths: LandingPaths, before_batch: int | None = None) -> None:
    """Move the files loaded by batches before ``before_batch`` (default: by
    all batches) that are still in the landing folder to the archive.  A
    batch that may run again still needs its files, so it must be committed.
    Where the archive has a file of that name already, another one was sent
    under it later: it goes to the ``repeated`` folder, named with the time of
    its last change.  The driver handles only the names of files now in the
    landing folder."""
    files, landing = file_system(spark, paths.landing_dir)
    waiting = [(f.getPath().getName(),) for f in files.listStatus(landing) if f.isFile()]
    ledger = read_log(spark, paths.ledger_dir, LEDGER_SCHEMA).where(F.col("status") == "loaded")
    if before_batch is not None:
        ledger = ledger.where(F.col("batch") < before_batch)
    loaded = spark.createDataFrame(waiting, "source_file string").join(ledger, "source_file", "left_semi").collect()
    path = spark._jvm.org.apache.hadoop.fs.Path
    archive, repeated = path(paths.archive_dir), path(paths.archive_dir, REPEATED)
    files.mkdirs(repeated)
    for row in loaded:
        source, to = path(landing, row.source_file), path(archive, row.source_file)
        if files.exists(to):
            to = path(repeated, f"{files.getFileStatus(source).getModificationTime()}-{row.source_file}")
        if not files.rename(source, to):
            raise RuntimeError(f"could not move {row.source_file} to {to}")


def repeated_files(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    """(source_file, arrived, bytes) of files sent under the name of an
    archived one."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(f"{paths.archive_dir.rstrip('/')}/{REPEATED}")
    return found.select(F.regexp_extract("path", r"[^/]*/[0-9]+-([^/]*)\z", 1).alias("source_file"),
                        F.col("modificationTime").alias("arrived"), F.col("length").alias("bytes"))


def ledger_table(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One row per file name: its first decision in the stream."""
    log = read_log(spark, ledger_dir, LEDGER_SCHEMA)
    return pick_one(log, ["source_file"], [F.col("batch").asc()]).select("source_file", "feed", "status", "rows")
