"""Incremental KPI maintenance: what a refresh recomputes equals a full
build on the same state, and what it does not select keeps its stored value."""

from pyspark.sql import functions as F

from tidemark.plans import history, incremental
from tidemark.sources.feeds import Feeds
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_daily_sales_refresh_recomputes_from_the_stored_mark(spark):
    feeds = Feeds.load(spark, data_dir("sf0.001"))
    runs = sorted(r[0] for r in feeds.orders.select(F.to_date("ingestion_timestamp")).distinct().collect())
    previous, last = runs[-2], runs[-1]
    v = history.all_versions(feeds, materialize=True)
    items = incremental.stored_items(feeds, v)
    first = incremental.refresh_daily_sales(None, incremental.silver_at(v, items, previous))
    first = first.cache()
    mark = first.agg(F.max("order_date")).first()[0]
    final = incremental.silver_at(v, items, last)
    merged = incremental.refresh_daily_sales(first, final)
    rebuilt = incremental.refresh_daily_sales(None, final)
    recomputed = F.col("order_date") >= F.lit(mark)
    assert spark_rows(merged.where(recomputed)) == spark_rows(rebuilt.where(recomputed))
    assert spark_rows(merged.where(~recomputed)) == spark_rows(first.where(~recomputed))
    first.unpersist()


def test_product_refresh_touches_only_products_with_new_lines(spark):
    feeds = Feeds.load(spark, data_dir("sf0.001"))
    runs = sorted(r[0] for r in feeds.orders.select(F.to_date("ingestion_timestamp")).distinct().collect())
    previous, last = runs[-2], runs[-1]
    v = history.all_versions(feeds, materialize=True)
    items = incremental.stored_items(feeds, v)
    first = incremental.refresh_product_performance(
        None, incremental.silver_at(v, items, previous), incremental.gold_clock(previous)).cache()
    now = incremental.gold_clock(last)
    merged = incremental.refresh_product_performance(first, incremental.silver_at(v, items, last), now)
    refreshed = merged.where(F.col("last_updated_timestamp") == F.lit(now).cast("timestamp_ntz"))
    impacted = {str(r[0]) for r in items.where(F.col("load_date") == F.lit(last)).join(
        v.products.where(F.col("_next_run").isNull() | (F.col("_next_run") > F.lit(last))), "product_key").select(
        "product_id").distinct().collect()}
    assert {r.product_id for r in refreshed.collect()} <= impacted | {None}
    kept = merged.join(refreshed.select("product_id"), "product_id", "left_anti")
    assert spark_rows(kept) == spark_rows(first.join(refreshed.select("product_id"), "product_id", "left_anti"))
    first.unpersist()
