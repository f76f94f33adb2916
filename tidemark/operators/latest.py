"""Pick one record per business key by an explicit, total order.

The feeds resend records, so every consumer first decides which copy of a
key counts.  The order is always spelled out in full, down to comparing the
remaining columns, so the pick never depends on partitioning.

``row_number() = 1`` over a key window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so even a
key holding a large share of the rows reaches the shuffle pre-reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greater_row(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Sort expressions that prefer the greater row, comparing the columns of
    ``df`` left to right with NULL lowest."""
    return [F.col(c).desc_nulls_last() for c in df.columns if c not in exclude]


def latest_order(df: DataFrame, source_time: str | None = None) -> list[Column]:
    """Most recently received first: latest ``ingestion_timestamp``, then the
    later ``source_time`` (if given, NULL lowest), then the greater
    ``source_file``, then the greater row."""
    order = [F.col("ingestion_timestamp").desc_nulls_last()]
    if source_time:
        order.append(F.col(source_time).desc_nulls_last())
    order.append(F.col("source_file").desc_nulls_last())
    return order + greater_row(df)


def first_received_order(df: DataFrame) -> list[Column]:
    """Earliest ``ingestion_timestamp`` first, then the greater
    ``source_file``, then the greater row."""
    return [F.col("ingestion_timestamp").asc_nulls_last(), F.col("source_file").desc_nulls_last()] + greater_row(df)


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_per_key(df: DataFrame, key: str, source_time: str | None = None) -> DataFrame:
    """The most recently received row of every non-NULL ``key``."""
    return pick_one(df.where(F.col(key).isNotNull()), [key], latest_order(df, source_time))


def first_per_key(df: DataFrame, key: str) -> DataFrame:
    """The first received row of every non-NULL ``key``."""
    return pick_one(df.where(F.col(key).isNotNull()), [key], first_received_order(df))
