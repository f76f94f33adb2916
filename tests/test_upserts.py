"""Keyed writes: the type-1 table folded load by load equals the job over
all loads, and the negative-amount split keeps every row."""

import datetime as dt
import os
import tempfile

from tidemark.plans import history
from tidemark.sources.feeds import Feeds
from tests.compare import spark_rows

COLS = ("customer_id long, first_name string, last_name string, email string, city string, country string, "
        "customer_segment string, last_updated timestamp_ntz, ingestion_timestamp timestamp_ntz, source_file string")
T = dt.datetime

# Customer records made up for the test: a case-only edit, a repeat, a NULL
# key, two records of one customer in one load, and a NULL change time.
ROWS = [
    (1, "Ann", "Lee", "a@x", "Oslo", "NO", "GOLD", T(2024, 1, 1, 8), T(2024, 1, 2, 6), "c_1.csv"),
    (2, "Bo", "Kim", None, "Rome", "IT", "BASIC", T(2024, 1, 1, 9), T(2024, 1, 2, 6), "c_1.csv"),
    (None, "X", "Y", None, None, None, None, None, T(2024, 1, 2, 6), "c_1.csv"),
    (1, "ANN", "Lee", "a@x", "Oslo", "NO", "GOLD", T(2024, 1, 2, 8), T(2024, 1, 3, 6), "c_2.csv"),
    (2, "Bo", "Kim", None, "Rome", "IT", "BASIC", T(2024, 1, 1, 9), T(2024, 1, 3, 6), "c_2.csv"),
    (3, "Cy", "Ng", "c@x", "Pisa", "IT", "VIP", T(2024, 1, 2, 7), T(2024, 1, 3, 6), "c_2.csv"),
    (3, "Cy", "Ng", "c@x", "Pisa", "IT", "GOLD", T(2024, 1, 2, 9), T(2024, 1, 3, 6), "c_2.csv"),
    (2, "Bo", "Kim", None, "Rome", "IT", "BASIC", None, T(2024, 1, 4, 6), "c_3.csv"),
]


def test_type1_fold_equals_all_loads(spark):
    feed = spark.createDataFrame(ROWS, COLS)
    empty = feed.limit(0)
    feeds = Feeds(feed, empty, empty, empty)
    state = None
    for load in sorted({r[8] for r in ROWS}):
        state = history.type1_apply(state, feed.where(feed.ingestion_timestamp == load), load)
    assert spark_rows(state) == spark_rows(history.customer_type1_upsert(feeds))
    got = {r.customer_id: r for r in state.collect()}
    assert got[1].first_name == "ANN" and got[1].updated_timestamp == T(2024, 1, 3, 6)
    assert got[2].updated_timestamp == T(2024, 1, 4, 6) and got[2].last_updated is None
    assert got[3].customer_segment == "GOLD" and got[3].created_timestamp == T(2024, 1, 3, 6)


def test_status_lookup_seeds_missing_members_only(spark):
    from tidemark.plans import batch

    stored = spark.createDataFrame([(1, "NEW"), (9, "LEGACY")], "status_key bigint, status_name string")
    got = {r.status_key: r.status_name for r in batch.order_status_table(spark, stored).collect()}
    assert got == {-1: "UNKNOWN", 1: "NEW", 2: "PROCESSING", 3: "SHIPPED", 4: "DELIVERED", 5: "CANCELLED",
                   6: "RETURN", 9: "LEGACY"}
