"""Segment trends counted with interval events equal a literal per-date
evaluation over every customer."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tidemark.plans import incremental, trends
from tidemark.sources.feeds import Feeds
from tests import brute
from tests.compare import normalize_rows, spark_rows
from tests.conftest import data_dir


def _segment_on(records, day):
    """Segment of the record with the greatest last_updated dated on or before day."""
    best = None
    for r in records:
        if r["last_updated"].date() <= day:
            key = brute.desc_key([r["last_updated"], r["ingestion_timestamp"], r["source_file"]]
                                 + [r[c] for c in brute.CUSTOMER_COLS])
            if best is None or key > best[0]:
                best = (key, r["customer_segment"].strip(" ").upper())
    return None if best is None else best[1]


def expected_trends(tables_dir, floor):
    customers = [r for r in brute.read(tables_dir, "customer_feed") if r["customer_id"] is not None
                 and r["last_updated"] is not None and r["customer_segment"] is not None]
    by_id = defaultdict(list)
    for r in customers:
        by_id[r["customer_id"]].append(r)
    orders = brute.read(tables_dir, "order_feed")
    groups = defaultdict(list)
    for r in orders:
        if r["order_id"] is not None:
            groups[r["order_id"]].append(r)
    current = [brute.pick(rs, ["ingestion_timestamp", "source_file"], brute.ORDER_COLS) for rs in groups.values()]
    dates = sorted({o["order_date"] for o in current if o["order_date"] is not None and o["order_date"] > floor})
    spend = defaultdict(Decimal)
    for o in current:
        if o["order_date"] in dates and o["customer_id"] is not None:
            spend[(o["customer_id"], o["order_date"])] += o["total_amount"] or Decimal(0)
    out = []
    for d in dates:
        active, new, churned, revenue = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(Decimal)
        for cid, records in by_id.items():
            seg = _segment_on(records, d)
            if seg is None:
                continue
            active[seg] += 1
            if min(r["last_updated"] for r in records).date() == d:
                new[seg] += 1
            revenue[seg] += spend.get((cid, d), Decimal(0))
            before = _segment_on(records, d - dt.timedelta(days=1))
            if before is not None and before != seg:
                churned[before] += 1
        for seg in active:
            avg = (revenue[seg] / active[seg]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            out.append((d, seg, active[seg], new[seg], churned[seg], revenue[seg], avg))
    return normalize_rows(out)


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_segment_trends_equal_per_date_evaluation(spark, tables):
    d = data_dir(tables)
    floor = dt.date(2023, 1, 1)
    got = spark_rows(trends.customer_segment_trends(Feeds.load(spark, d), floor))
    assert got == expected_trends(d, floor)


def expected_joined_trends(silver_customers, silver_orders, dates):
    """The report as a join of every date to every valid customer version."""
    out = []
    for d in dates:
        active, new, revenue = defaultdict(set), defaultdict(set), defaultdict(Decimal)
        for c in silver_customers:
            if c["customer_segment"] is None:
                continue
            to = c["effective_to_date"]
            if c["effective_from_date"] <= d and (to is None or to > d):
                active[c["customer_segment"]].add(c["customer_id"])
                if c["effective_from_date"] == d:
                    new[c["customer_segment"]].add(c["customer_id"])
                for o in silver_orders.get((c["customer_key"], d), []):
                    revenue[c["customer_segment"]] += o or Decimal(0)
        for seg, ids in active.items():
            avg = (revenue[seg] / len(ids)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            out.append((d, seg, len(ids), len(new[seg]), 0, revenue[seg], avg))
    return normalize_rows(out)


def test_incremental_segment_trends_equal_date_by_customer_join(spark):
    feeds = Feeds.load(spark, data_dir("sf0.001"))
    silver = incremental.silver_as_of(feeds)
    now = dt.datetime(2025, 7, 2, 7, 0)
    got = incremental.refresh_segment_trends(None, silver, now).drop("created_timestamp")
    customers = [r.asDict() for r in silver.customers.collect()]
    orders = defaultdict(list)
    for r in silver.orders.where("is_current").collect():
        orders[(r.customer_key, r.order_date)].append(r.total_amount)
    dates = sorted({r.order_date for r in silver.orders.collect()
                    if r.order_date is not None and r.order_date > incremental.SEGMENT_FLOOR})
    assert spark_rows(got) == expected_joined_trends(customers, orders, dates)
