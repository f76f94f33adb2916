"""Dense, reproducible surrogate keys without a single-partition sort.

A global ``row_number()`` moves the whole table into one task.  Instead the
rows are cut into cells of (group, id bucket); only the small table of cell
counts is ordered, giving each cell its starting offset, and rows are then
numbered inside their cell.  The result equals a global rank by
(group, id) and does not depend on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 14


def sequence_keys(df: DataFrame, group: str, id_col: str, key_col: str,
                  start: int | Column = 0, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``key_col`` = start + rank of (group, id_col), counting from 1.

    ``(group, id_col)`` must be unique and non-NULL.  ``group`` is a coarse
    ordering column such as a run date; ``id_col`` an integral business key.
    A cell holds at most ``bucket_width`` rows, which bounds every task.
    """
    bucket = F.floor(F.col(id_col) / F.lit(bucket_width)).alias("_bucket")
    cells = df.groupBy(group, bucket).agg(F.count(F.lit(1)).alias("_cell_rows"))

    # Rows before each group, from one row per group (as many as runs).
    groups = cells.groupBy(group).agg(F.sum("_cell_rows").alias("_group_rows"))
    groups = groups.withColumn(
        "_group_offset",
        F.coalesce(F.sum("_group_rows").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    # Rows before each cell inside its group.
    cells = cells.withColumn(
        "_cell_offset",
        F.coalesce(F.sum("_cell_rows").over(
            Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    offsets = cells.join(groups.select(group, "_group_offset"), group).select(
        group, "_bucket", (F.col("_group_offset") + F.col("_cell_offset")).alias("_offset"))

    numbered = df.withColumn("_bucket", F.floor(F.col(id_col) / F.lit(bucket_width))).join(
        offsets, [group, "_bucket"])
    in_cell = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(id_col))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(key_col, (start_col + F.col("_offset") + in_cell).cast("bigint")).drop(
        "_bucket", "_offset")
