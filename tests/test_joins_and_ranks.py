"""As-of joins, dense ranks and write rules, compared with plain loops."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidemark.operators.as_of import as_of_join, hot_keys
from tidemark.operators.contract import broken, enforced
from tidemark.operators.ranking import dense_rank_from_top


@pytest.mark.parametrize("slice_facts", [10, 1_000_000])
def test_facts_meet_the_version_in_force(spark, slice_facts):
    rng = random.Random(1)
    # Key 0 is on most facts; key 9 has no version; times tie and are missing.
    facts = [(n, rng.choice([0, 0, 0, 0, 1, 2, 9, None]), rng.choice([*range(20), None])) for n in range(400)]
    versions = [(rng.choice([0, 1, 2, None]), rng.choice([*range(0, 20, 2), None]), rng.randint(0, 3), f"v{n}") for n in range(60)]
    df = spark.createDataFrame(facts, "n int, k int, at int").repartition(4)
    known = spark.createDataFrame(versions, "k int, since int, tie int, label string").repartition(3)
    hot = hot_keys(df, "k", slice_facts)
    assert hot.count() == (4 if slice_facts == 10 else 0)
    joined = as_of_join(df, known, "k", F.col("at"), [F.col("since"), F.col("tie"), F.col("label")], hot)
    assert joined.columns == [*df.columns, "version"]
    got = {row.n: row.version and row.version.label for row in joined.collect()}
    assert len(got) == len(facts)
    for n, key, at in facts:
        past = [version[1:] for version in versions if None not in (key, at, version[1]) and version[0] == key and version[1] <= at]
        assert got[n] == (max(past)[2] if past else None)


def test_ranks_count_distinct_values_from_the_top(spark):
    rng = random.Random(2)
    rows = [(n, rng.choice("aaab"), rng.choice([None, 0, 0, *range(300)])) for n in range(900)]
    df = spark.createDataFrame(rows, "n int, g string, v int").withColumn("v", F.col("v").cast("decimal(18,4)")).repartition(4)
    got = {row.n: row.rank for row in dense_rank_from_top(df, "g", "v", "rank").collect()}
    for group in "ab":
        values = sorted({-1 if v is None else v for _, g, v in rows if g == group}, reverse=True)
        for n, g, v in rows:
            if g == group:
                assert got[n] == values.index(-1 if v is None else v) + 1


def test_writes_fail_rather_than_store_a_broken_row(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (3, "long")], "id int, name string")
    rules = {"null id": F.col("id").isNull(), "long name": F.length("name") > 3}
    assert [row[0] for row in rows.orderBy("name").select(broken(rules)).collect()] == [[], ["null id"], ["long name"]]
    enforced(rows.where("id = 1"), rules).write.parquet(str(tmp_path / "good"))
    with pytest.raises(PySparkException, match="null id"):
        enforced(rows.where("name != 'long'"), rules).write.parquet(str(tmp_path / "bad"))
    assert not (tmp_path / "bad" / "_SUCCESS").exists()
