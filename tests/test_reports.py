"""Approximate counts stay within their promised error, and the history
reports agree with a brute force over the replayed history."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import history
from tests import brute
from tests.compare import normalize_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_daily_customers_within_five_percent(spark, tables):
    d = data_dir(tables)
    got = jobs.approx_daily_distinct_customers(spark, d)
    orders = spark.read.parquet(f"{d}/order_feed.parquet").where("order_date is not null")
    exact = orders.groupBy("order_date").agg(F.count_distinct("customer_id").alias("exact"))
    joined = exact.join(got, "order_date", "full_outer").collect()
    assert joined and all(r.exact is not None and r.approx_customers is not None for r in joined)
    assert all(abs(r.approx_customers - r.exact) <= 0.05 * r.exact for r in joined)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_product_buyers_within_five_percent(spark, tables):
    d = data_dir(tables)
    got = jobs.approx_product_buyers(spark, d)
    items = spark.read.parquet(f"{d}/order_item_feed.parquet").where("product_id is not null")
    orders = spark.read.parquet(f"{d}/order_feed.parquet").where("customer_id is not null")
    exact = items.join(orders.select("order_id", "customer_id"), "order_id").groupBy("product_id").agg(
        F.count_distinct("customer_id").alias("exact"))
    joined = exact.join(got, "product_id", "full_outer").collect()
    assert joined and all(r.exact is not None and r.approx_buyers is not None for r in joined)
    assert all(abs(r.approx_buyers - r.exact) <= 0.05 * r.exact for r in joined)


def expected_findings(versions):
    end = dt.date(9999, 12, 31)
    by_id = defaultdict(list)
    for v in versions:
        by_id[v["customer_id"]].append(v)
    out = []
    for cid, vs in by_id.items():
        vs.sort(key=lambda v: v["_key"])
        for i, v in enumerate(vs):
            to = v["effective_to_date"] or end
            if to < v["effective_from_date"]:
                out.append((cid, v["_key"], "inverted", None))
            for w in vs[:i]:
                wto = w["effective_to_date"] or end
                if max(v["effective_from_date"], w["effective_from_date"]) <= min(to, wto):
                    out.append((cid, v["_key"], "overlap", w["_key"]))
            if i + 1 < len(vs) and (vs[i + 1]["effective_from_date"] - to).days > 1:
                out.append((cid, v["_key"], "gap", vs[i + 1]["_key"]))
        if sum(v["is_current"] for v in vs) != 1:
            out.append((cid, None, "current_count", None))
    return normalize_rows(out)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_integrity_report_equals_pairwise_check(spark, tables):
    d = data_dir(tables)
    versions, _ = brute.customer_history(d)
    assert spark_rows(jobs.scd2_integrity_report(spark, d)) == expected_findings(versions)


def test_integrity_report_finds_planted_defects(spark):
    rows = [(1, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 10), False),
            (1, 2, dt.date(2024, 1, 5), None, True),          # overlaps key 1
            (2, 3, dt.date(2024, 2, 1), dt.date(2024, 1, 1), False),   # inverted, and no current version
            (3, 4, dt.date(2024, 1, 1), dt.date(2024, 1, 2), False),
            (3, 5, dt.date(2024, 3, 1), None, True)]          # gap after key 4
    h = spark.createDataFrame(rows, "customer_id long, customer_key long, effective_from_date date, "
                                    "effective_to_date date, is_current boolean")
    got = {tuple(r) for r in history.scd2_integrity_report(h).collect()}
    assert got == {(1, 2, "overlap", 1), (2, 3, "inverted", None), (2, None, "current_count", None),
                   (3, 4, "gap", 5)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_changes_by_run_explain_each_version(spark, tables):
    d = data_dir(tables)
    versions, opened = brute.customer_history(d)
    by_key = {v["_key"]: v for v in versions}
    previous, out = {}, []
    for run in sorted(opened):
        for cid, key in sorted(opened[run].items()):
            v, p = by_key[key], previous.get(cid)
            fields = [] if p is None else [f for i, f in enumerate(brute.TEXTS) if v["_t"][i] != p["_t"][i]]
            out.append((run, cid, "new" if p is None else "changed", tuple(fields)))
            previous[cid] = v
    got = spark_rows(jobs.customer_changes_by_run(spark, d))
    assert got == normalize_rows(out)
    assert all(kind == "new" or fields for _, _, kind, fields in got)
