"""Type-2 history: one version per change of the tracked value.

Two entry points compute the same history:

* ``apply_run`` applies one run's batch to the stored history: it closes the
  changed current versions and opens new ones in a single plan, so one write
  replaces the table.  Applying the same batch twice changes nothing.
* ``replay_versions`` rebuilds the history of many runs at once.  Each run
  changes a key only through its own pick for that run, so the versions are
  the picks whose tracked value differs from the previous pick of the same
  key: a ``lag`` over the key's picks ordered by run.  Versions per key are
  bounded by the number of runs, so the per-key windows stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.keys import sequence_keys
from tidemark.session import materialize


def replay_versions(picks: DataFrame, key: str, run_col: str, tracked: Sequence[Column]) -> DataFrame:
    """Rows of ``picks`` (one per key and run) that open a version, with
    ``_next_run``, the run of the key's next version (NULL if current), and
    ``_prev_tracked``, the tracked value of the version it replaces."""
    w = Window.partitionBy(key).orderBy(run_col)
    marked = picks.withColumn("_tracked", F.struct(*[c.alias(f"t{i}") for i, c in enumerate(tracked)])).withColumn("_prev_tracked", F.lag("_tracked").over(w))
    opened = marked.where(~F.col("_tracked").eqNullSafe(F.col("_prev_tracked")))
    return opened.withColumn("_next_run", F.lead(run_col).over(w))


def assign_keys(versions: DataFrame, run_col: str, key: str, surrogate: str,
                start: int | Column = 0) -> DataFrame:
    """Number versions 1, 2, 3 ... (after ``start``) by run, then business key."""
    return sequence_keys(versions, run_col, key, surrogate, start=start)


def apply_run(history: DataFrame, picks: DataFrame, *, key: str, surrogate: str,
              tracked: Sequence[Column], tracked_of_history: Sequence[Column],
              close: dict[str, Column], new_version: dict[str, Column]) -> DataFrame:
    """Next state of ``history`` after one run.

    ``picks`` holds at most one row per key.  A pick opens a version when
    its key has no current version or its tracked value differs from the
    current one's.  The replaced current version takes the ``close``
    values, which may refer to the new record as ``_pick.<column>``; the
    new version's columns come from ``new_version`` (evaluated over the
    pick) and its surrogate key continues after the largest stored one.
    """
    cols = history.columns
    current = history.where(F.col("is_current")).select(
        F.col(key).alias("_k"), F.struct(*[c.alias(f"t{i}") for i, c in enumerate(tracked_of_history)]).alias("_cur"))
    cand = picks.withColumn("_new", F.struct(*[c.alias(f"t{i}") for i, c in enumerate(tracked)]))
    # The run's changes are few and read several times, so they are found once.
    changed = materialize(cand.join(current, cand[key] == current["_k"], "left").where(
        ~F.col("_new").eqNullSafe(F.col("_cur"))).drop("_k"), "changed-versions")
    top = history.agg(F.max(surrogate)).first()[0] or 0
    opened = changed.select(*[expr.alias(name) for name, expr in new_version.items()])
    opened = sequence_keys(opened.withColumn("_run", F.lit(0)), "_run", key, surrogate, start=top).drop("_run")

    closing = changed.where(F.col("_cur").isNotNull()).select(
        F.col(key).alias("_close"), F.struct(*[F.col(c) for c in picks.columns]).alias("_pick"))
    flagged = history.join(closing, (history[key] == closing["_close"]) & history["is_current"], "left")
    updated = flagged.select(*[
        F.when(F.col("_close").isNotNull(), close[c]).otherwise(F.col(c)).alias(c) if c in close else F.col(c)
        for c in cols])
    return updated.unionByName(opened.select(*cols))


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
