"""Ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.running import running_total

# Ranges of about equally many distinct values that a group is ranked in.
RANGES = 100


def dense_rank_from_top(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the dense rank of ``value`` within ``group``, greatest
    first and NULL last.  ``group`` must not be NULL.

    A dense rank counts the distinct values down to a row's own.  They are cut
    at the group's percentiles, so that tasks count within ranges of values; a
    range starts at the number of values in all ranges above it."""
    values = rows.select(group, value).distinct()
    cuts = values.groupBy(group).agg(F.percentile_approx(value, [k / RANGES for k in range(1, RANGES)]).alias("_cuts"))
    above = F.size(F.filter(F.coalesce("_cuts", F.array()), lambda cut: cut > F.col(value)))
    placed = values.join(cuts, group).withColumn("_range", F.when(F.col(value).isNull(), RANGES).otherwise(above)).drop("_cuts")
    ranks = running_total(placed, [group], F.col("_range"), [F.col(value).desc_nulls_last()], F.lit(1), name).select(
        F.col(group).alias("_group"), F.col(value).alias("_value"), name)
    return rows.join(ranks, (F.col(group) == F.col("_group")) & F.col(value).eqNullSafe(F.col("_value"))).drop("_group", "_value")
