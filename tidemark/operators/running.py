"""Running totals over ordered groups of any size.

A window over a whole group sorts it in one task.  Here a group is cut into
blocks that follow each other in its order.  Each block is summed first; a window
over these few sums says what stands before a block, and the rows only need a
window within their block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: list[str], block: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the row and all rows of its group
    before it.

    Blocks must follow each other in the order of the group: a row of a smaller
    block comes before every row of a larger one.  Neither the columns of
    ``group`` nor ``block`` may be null.  Rows that are equal in ``order`` follow
    each other in any sequence.
    """
    rows = rows.withColumn("_block", block)
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.groupBy(*group, "_block").agg(F.sum(value).alias("_sum")).select(
        *group, "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(sums, [*group, "_block"]).withColumn(name, F.col("_before") + F.sum(value).over(within)).drop("_block", "_before")
