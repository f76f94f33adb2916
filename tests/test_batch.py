"""One run applied to stored silver tables equals the history rebuilt from
all runs, table by table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import batch, incremental
from tidemark.sources.feeds import Feeds
from tests.compare import spark_rows
from tests.conftest import data_dir


def _runs(feeds):
    dates = set()
    for df in feeds.by_table().values():
        dates |= {r[0] for r in df.select(F.to_date("ingestion_timestamp")).distinct().collect()}
    return sorted(dates)


def _only(feeds, day):
    pick = F.to_date("ingestion_timestamp") == F.lit(day)
    return Feeds(*[df.where(pick) for df in (feeds.customers, feeds.products, feeds.orders, feeds.items)])


def _upto(feeds, day):
    pick = F.to_date("ingestion_timestamp") <= F.lit(day)
    return Feeds(*[df.where(pick) for df in (feeds.customers, feeds.products, feeds.orders, feeds.items)])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_one_run_equals_rebuilt_history(spark, tables):
    feeds = Feeds.load(spark, data_dir(tables))
    runs = _runs(feeds)
    middle = len(runs) // 2
    for previous, last in [(runs[-2], runs[-1])] if tables == "sf0.001" else [(runs[middle], runs[middle + 1])]:
        before = incremental.silver_as_of(feeds, previous)
        after = incremental.silver_as_of(feeds, last)
        new = _only(feeds, last)
        now = dt.datetime.combine(last, dt.time(6, 30))
        customers = batch.customers_run(before.customers, new.customers, last)
        products = batch.products_run(before.products, new.products, last)
        orders = batch.orders_run(before.orders, new.orders, customers)
        waiting = batch.waiting_lines(_upto(feeds, previous).items, before.items)
        new_items, _ = batch.items_run(before.items, new.items, waiting, orders, products, last, now)
        items = before.items.unionByName(new_items)
        assert spark_rows(customers) == spark_rows(after.customers)
        assert spark_rows(products) == spark_rows(after.products)
        assert spark_rows(orders) == spark_rows(after.orders)
        assert spark_rows(items) == spark_rows(after.items)


def test_rerun_of_an_applied_run_changes_nothing(spark):
    feeds = Feeds.load(spark, data_dir("odd"))
    last = _runs(feeds)[-1]
    after = incremental.silver_as_of(feeds, last)
    again = batch.customers_run(after.customers, _only(feeds, last).customers, last)
    assert spark_rows(again) == spark_rows(after.customers)
    again = batch.products_run(after.products, _only(feeds, last).products, last)
    assert spark_rows(again) == spark_rows(after.products)


def test_batch_rerun_changes_nothing(spark, tmp_path):
    d = data_dir("sf0.001")
    warehouse = str(tmp_path / "warehouse")
    first = spark_rows(jobs.medallion_batch_run(spark, d, warehouse))
    again = spark_rows(jobs.medallion_batch_run(spark, d, warehouse))
    assert first == again
    landed = spark.read.parquet(f"{d}/landed_lines.parquet")
    archive = spark.read.parquet(f"{warehouse}/landing/archive")
    waiting = spark.read.parquet(f"{warehouse}/landing/waiting")
    assert archive.count() + waiting.count() == landed.count()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_earlier_state_derived_from_all_runs_equals_rebuild(spark, tables):
    from tidemark.plans import history

    feeds = Feeds.load(spark, data_dir(tables))
    runs = _runs(feeds)
    v = history.all_versions(feeds, materialize=True)
    items = incremental.stored_items(feeds, v)
    for day in (runs[len(runs) // 3], runs[-2]):
        derived = incremental.silver_at(v, items, day)
        rebuilt = incremental.silver_as_of(feeds, day)
        for a, b in zip(derived, rebuilt):
            assert spark_rows(a) == spark_rows(b)


def test_waiting_lines_have_no_order_version(spark):
    from tidemark.plans import history

    d = data_dir("odd")
    feeds = Feeds.load(spark, d)
    waiting = jobs.waiting_order_lines(spark, d)
    versions = history.order_versions(feeds).select("order_id").distinct()
    assert waiting.count() > 0
    assert waiting.join(versions, "order_id", "left_semi").count() == 0
    loaded = history.silver_order_items_load(feeds).count()
    firsts = feeds.items.where("order_item_id is not null").select("order_item_id").distinct().count()
    assert loaded + waiting.count() == firsts
