"""Session settings the pipeline relies on, and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job needs for correct results: timestamps carry no zone and
# arithmetic must fail rather than silently overflow.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# Settings that let Spark re-plan at run time: coalesce small shuffle
# partitions, split skewed join partitions (one customer places a few percent
# of all orders, one product sits on a tenth of all lines) and switch a join
# to broadcast only after measuring the real size of a side.
ADAPTIVE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# By default 10,000 rows go to Python at once, however long their texts are, and
# tasks hold them several times over.  A longer row still goes whole.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session and return it."""
    for key, value in {**REQUIRED_CONF, **ADAPTIVE_CONF}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, staged tables and lineage cuts live below it, so they
    survive the loss of any executor.  It must be set by whoever runs the
    session; on a cluster a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no shared storage to name; a fresh
        # local folder serves, and becomes the context's checkpoint folder.
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def map_texts(df: DataFrame, function: Callable[[Iterator], Iterator], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` in batches of bounded size, for rows that hold whole
    texts.  Spark reads the bound when the result is computed, so it stays set."""
    df.sparkSession.conf.set(BATCH_BYTES, MOST_BATCH_BYTES)
    return df.mapInArrow(function, schema)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of what is written meanwhile as soon as it is
    written; else they stay until the driver happens to collect its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and read it
    back: cuts the lineage, survives executor loss, and lets a table that
    several steps read be computed once."""
    return stage(df, purpose).rows


class Staged(NamedTuple):
    """A table written once below the checkpoint root, and its folder."""

    rows: DataFrame
    path: str

    def drop(self) -> None:
        """Delete the folder, once nothing will read ``rows`` again."""
        files, where = file_system(self.rows.sparkSession, self.path)
        files.delete(where, True)


def stage(df: DataFrame, purpose: str) -> Staged:
    """Write ``df`` once as Parquet below the checkpoint root.

    The folder goes when the session's JVM ends, or earlier with ``drop``,
    so repeated runs do not fill the shared storage.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    with _shuffles_removed(spark):
        df.write.parquet(path)
    files, where = file_system(spark, path)
    files.deleteOnExit(where)
    return Staged(spark.read.schema(df.schema).parquet(path), path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where
