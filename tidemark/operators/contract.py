"""Rules that a table's rows must keep, enforced by the job that writes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broken(rules: dict[str, Column]) -> Column:
    """Names of the rules that a row breaks, in their order.  Each rule is the
    condition that breaks it; a NULL condition does not."""
    return F.filter(F.array(*[F.when(condition, F.lit(name)) for name, condition in rules.items()]), lambda name: name.isNotNull())


def enforced(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``rows`` as they are; but computing them fails at the first row that
    breaks a rule.  A write that fails commits nothing, so a table written from
    this never holds such a row."""
    found = broken(rules)
    return rows.where(F.when(F.size(found) > 0, F.raise_error(F.concat(F.lit("a row breaks "), F.array_join(found, ", ")))).otherwise(F.lit(True)))
