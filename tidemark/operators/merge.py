"""Keyed table maintenance without in-place updates.

Parquet files cannot be updated, so each operation returns the table's next
state as a DataFrame, to be written to a new path.  Unchanged rows pass
through an anti join, so only the changed keys meet the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(prior: DataFrame | None, source: DataFrame, keys: Sequence[str],
           insert_only: dict[str, Column] | None = None) -> DataFrame:
    """Rows of ``source`` replace the stored rows with the same keys (NULL
    values included) and new keys are inserted.  ``insert_only`` columns
    are set on insert and keep their stored value on update."""
    insert_only = insert_only or {}
    if prior is None:
        return source.select("*", *[expr.alias(name) for name, expr in insert_only.items()])
    keys = list(keys)
    untouched = prior.join(source.select(*keys), keys, "left_anti")
    kept = prior.select(*keys, *insert_only.keys(), F.lit(True).alias("_stored"))
    touched = source.join(kept, keys, "left").select(
        *source.columns,
        *[F.when(F.col("_stored"), F.col(name)).otherwise(expr).alias(name) for name, expr in insert_only.items()])
    return untouched.unionByName(touched.select(*prior.columns))


def insert_missing(prior: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert the rows of ``source`` whose keys are not stored yet."""
    if prior is None:
        return source
    return prior.unionByName(source.join(prior.select(*keys), list(keys), "left_anti").select(*prior.columns))
