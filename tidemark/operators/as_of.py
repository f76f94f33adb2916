"""Joins facts with the version of a record that was in force at their time.

Facts and versions of a key are merged into one sequence by time, and the last
version seen is carried forward to the facts after it.  The work grows with the
number of facts and versions, however many versions a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Facts of one key that a task merges at once; more are split over several.
SLICE_FACTS = 1_000_000


def hot_keys(rows: DataFrame, key: str, slice_facts: int = SLICE_FACTS) -> DataFrame:
    """(key, slices) of the keys whose rows are too many for one task.  There
    are at most as many of them as ``rows`` holds slices."""
    slices = F.ceil(F.count("*") / slice_facts).cast("int")
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(slices.alias("slices")).where("slices > 1")


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, at: Column, since: list[Column], hot: DataFrame | None = None) -> DataFrame:
    """All rows of ``facts`` with ``version``: the row of ``versions`` with the
    same ``key`` that comes last by ``since``, among those whose first ``since``
    is at or before ``at``; NULL if there is none.

    Further ``since`` columns decide between versions of one time, NULL lowest.
    Versions without a time never apply.  Facts of ``hot`` keys (see
    ``hot_keys``) are dealt over several tasks, each with all versions of the
    key."""
    order = [f"_since{k}" for k in range(len(since))]
    starts = versions.select(F.col(key).alias("_key"), *[column.alias(name) for column, name in zip(since, order)], F.struct("*").alias("version"))
    starts = starts.where(F.col("_key").isNotNull() & F.col(order[0]).isNotNull())
    waiting = facts.select(F.col(key).alias("_key"), at.alias(order[0]), F.struct("*").alias("_fact"))
    matchable = F.col("_key").isNotNull() & F.col(order[0]).isNotNull()
    alone = waiting.where(~matchable)
    waiting = waiting.where(matchable)
    if hot is None:
        starts, waiting = starts.withColumn("_slice", F.lit(0)), waiting.withColumn("_slice", F.lit(0))
    else:
        slices = hot.select(F.col(key).alias("_key"), "slices")
        waiting = waiting.join(slices, "_key", "left").withColumn(
            "_slice", F.coalesce(F.pmod(F.xxhash64("_fact"), F.col("slices")).cast("int"), F.lit(0))).drop("slices")
        starts = starts.join(slices, "_key", "left").withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))).drop("slices")
    # At the same time a version comes before a fact, which has no version.
    merged = starts.unionByName(waiting, allowMissingColumns=True)
    sequence = Window.partitionBy("_key", "_slice").orderBy(
        order[0], F.col("_fact").isNotNull(), *[F.col(name).asc_nulls_first() for name in order[1:]]).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("version", F.last("version", ignorenulls=True).over(sequence)).where(F.col("_fact").isNotNull())
    return found.select("_fact.*", "version").unionByName(alone.select("_fact.*"), allowMissingColumns=True)
