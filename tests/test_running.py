"""Running totals in blocks, compared with a plain loop."""

import random

from pyspark.sql import functions as F

from tidemark.operators.running import running_total


def test_running_totals_match_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), k, rng.randint(-5, 5)) for k in range(300)]
    df = spark.createDataFrame(rows, "g string, k bigint, v bigint").repartition(5)
    got = {row.k: row.total for row in running_total(df, ["g"], F.floor(F.col("k") / 7), [F.col("k")], F.col("v"), "total").collect()}
    want, sums = {}, {"a": 0, "b": 0}
    for group, k, value in rows:
        sums[group] += value
        want[k] = sums[group]
    assert got == want
    assert running_total(df.limit(0), ["g"], F.col("k"), [F.col("k")], F.col("v"), "total").count() == 0
