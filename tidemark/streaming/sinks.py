"""A log-structured keyed table for micro-batch sinks.

Each micro-batch writes the new state of the keys it changed into its own
folder ``batch=<id>``, overwriting that folder if the batch runs again after
a restart, so a replayed batch never duplicates rows.  Readers take, per
key, the row of the newest batch.  Nothing is rewritten in place, which
keeps each micro-batch's cost proportional to its changes, not to the
table.

From time to time the log is compacted: a snapshot beside the table takes over
all batches up to one, and readers take the newest snapshot and the batches
after it.  So reading costs about the same after any number of batches.  The
batch folders that a snapshot covers stay until the owner of the table deletes
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.operators.latest import pick_one
from tidemark.session import file_system

# A log gets a snapshot after so many batches.
BATCHES_PER_SNAPSHOT = 100


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows; rerunning the same batch replaces them.
    ``partition_by`` lets readers of a few keys skip the other folders."""
    if partition_by:
        # Few files per partition value rather than one per task and value;
        # Spark splits values with many rows over several tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")


def _numbered(spark: SparkSession, pattern: str) -> list[int]:
    """Numbers at the end of the folders that match a glob."""
    files, where = file_system(spark, pattern)
    return sorted(int(found.getPath().getName().rpartition("=")[2]) for found in files.globStatus(where) or [])


def _snapshots(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}-snapshots"


def _newest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    complete = [k for k in _numbered(spark, f"{_snapshots(table_dir)}/upto=*") if path_exists(spark, f"{_snapshots(table_dir)}/upto={k}/_SUCCESS")]
    return max(complete, default=None)


def read_log(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All batches of a log table, with the batch id as column ``batch``.  Of
    the batches in a snapshot, only the rows that it kept are there."""
    root = table_dir.rstrip("/")
    full = StructType(list(schema.fields) + [StructField("batch", LongType(), True)])
    snapshot = _newest_snapshot(spark, root)
    later = [f"{root}/batch={k}" for k in _numbered(spark, f"{root}/batch=*") if snapshot is None or k > snapshot]
    log = spark.read.schema(full).option("basePath", root).parquet(*later) if later else spark.createDataFrame([], full)
    if snapshot is None:
        return log
    return spark.read.schema(full).parquet(f"{_snapshots(root)}/upto={snapshot}").unionByName(log)


def compact(spark: SparkSession, table_dir: str, schema: StructType, upto: int, keys: Sequence[str] = (),
            partition_by: Sequence[str] = ()) -> None:
    """Store a snapshot of all batches up to ``upto``, which must be complete:
    the newest row of every key, or every row of a log without keys."""
    log = read_log(spark, table_dir, schema).where(F.col("batch") <= upto)
    rows = pick_one(log, keys, [F.col("batch").desc()]) if keys else log
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{_snapshots(table_dir)}/upto={upto}")


def compact_if_due(spark: SparkSession, table_dir: str, schema: StructType, batch_id: int, keys: Sequence[str] = (),
                   partition_by: Sequence[str] = ()) -> None:
    """Call at the start of a batch, when all batches before are complete."""
    if batch_id and batch_id % BATCHES_PER_SNAPSHOT == 0:
        compact(spark, table_dir, schema, batch_id - 1, keys, partition_by)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def latest_state(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the newest batch."""
    return pick_one(log, keys, [F.col("batch").desc()]).drop("batch")
