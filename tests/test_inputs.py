"""Tables stored as folders of part files, and odd CSV lines."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.plans import analytics
from tidemark.sources.feeds import Feeds


@pytest.mark.parametrize("job,table", [(jobs.order_status_stream_upsert, "order_feed"), (jobs.streaming_daily_order_intake, "order_feed"),
                                       (jobs.streaming_item_dedupe, "order_item_feed")])
def test_streams_read_a_folder_of_part_files(spark, tmp_path, job, table):
    one_file = data_dir("sf0.001")
    source = spark.read.parquet(os.path.join(one_file, f"{table}.parquet"))
    source.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    key = {"order_feed": "order_id", "order_item_feed": "order_item_id"}[table]
    got = job(spark, str(tmp_path))
    assert got.count() == job(spark, one_file).count() > 0
    if key in got.columns:
        assert got.select(key).distinct().count() == source.where(F.col(key).isNotNull()).select(key).distinct().count()


# Lines made up for the test, with the fields they hold.
LINES = [
    ('1,5" pipe,x', ["1", '5" pipe,x']),
    ('" "," NULL "," Oslo ",null', [None, None, "Oslo", None]),
    ('"a,b", c ,"say ""hi"", then"', ["a,b", "c", 'say "hi", then']),
    (",,", [None, None, None]),
    ("", [None]),
    ("one", ["one"]),
    ("Null,\"\",x,", ["Null", None, "x", None]),
]


def test_estimates_hold_for_thousands_of_small_groups(spark):
    orders = spark.range(5000).select(F.expr("date_add(date'2020-01-01', cast(id as int))").alias("order_date"), "id").select(
        "order_date", F.explode(F.sequence(F.lit(1), F.lit(19))).alias("n"), "id").select("order_date", (F.col("id") * 100 + F.col("n")).alias("customer_id"))
    got = analytics.approx_daily_distinct_customers(Feeds(*[orders] * 4))
    assert got.where(F.abs(F.col("approx_customers") - 19) > 0.95).count() == 0
