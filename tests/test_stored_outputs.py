"""Jobs that also store their tables: what is stored equals what the job
returns without storing, and running again changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans import batch
from tidemark.sources.feeds import Feeds
from tests.compare import spark_rows
from tests.conftest import data_dir


def _files(folder):
    return {os.path.join(where, f): os.stat(os.path.join(where, f)).st_mtime_ns
            for where, _, files in os.walk(folder) for f in files}


@pytest.mark.parametrize("job, table, report", [
    ("bronze_orders_load", "bronze/order_feed", "reports/order_feed_files"),
    ("bronze_order_items_load", "bronze/order_item_feed", "reports/order_item_feed_files"),
    ("silver_customers_history", "silver/customers_history", "reports/set_aside_customers"),
    ("silver_products_history", "silver/products_history", "reports/set_aside_products"),
    ("silver_orders_history", "silver/orders_history", "reports/set_aside_orders"),
])
def test_job_stores_its_table_once(spark, tmp_path, job, table, report):
    d, folder = data_dir("odd"), str(tmp_path)
    run = getattr(jobs, job)
    want = spark_rows(run(spark, d))
    assert spark_rows(run(spark, d, warehouse_dir=folder)) == want
    before = _files(folder)
    assert spark_rows(run(spark, d, warehouse_dir=folder)) == want
    assert _files(folder) == before
    assert spark_rows(spark.read.parquet(f"{folder}/{table}").drop("run")) == want
    assert spark.read.parquet(f"{folder}/{report}").count() > 0


def test_loaded_files_are_archived_and_not_loaded_later(spark, tmp_path):
    d, folder = data_dir("odd"), str(tmp_path)
    now = jobs.next_load_time(Feeds.load(spark, d))
    rows = jobs.bronze_orders_load(spark, d, now, folder)
    names = {r[0] for r in rows.select("source_file").distinct().collect()}
    files = spark.read.parquet(f"{folder}/reports/order_feed_files")
    assert {r[0] for r in files.where("not rejected").select("source_file").collect()} >= names
    archive = spark.read.parquet(f"{folder}/landing/order_feed_archive")
    assert {r[0] for r in archive.select("source_file").distinct().collect()} >= names
    assert jobs.bronze_orders_load(spark, d, now.replace(hour=9), folder).count() == 0


def test_type1_customers_continue_from_the_stored_table(spark, tmp_path):
    feeds = Feeds.load(spark, data_dir("odd"))
    loads = [r[0] for r in feeds.customers.select("ingestion_timestamp").distinct().orderBy("ingestion_timestamp").collect()]
    earlier = Feeds(feeds.customers.where(F.col("ingestion_timestamp") <= F.lit(loads[-4])), *list(feeds.by_table().values())[1:])
    warehouse = batch.Warehouse(str(tmp_path))
    batch.store_type1_customers(spark, earlier, warehouse)
    got = batch.store_type1_customers(spark, feeds, warehouse)
    assert spark_rows(got) == spark_rows(jobs.customer_type1_upsert(spark, data_dir("odd")))
    assert len(os.listdir(tmp_path / "silver" / "customers_type1")) == 4


def test_quarantines_are_written(spark, tmp_path):
    d = data_dir("odd")
    negative = jobs.negative_amount_orders(spark, d, str(tmp_path))
    kept, set_aside = (spark.read.parquet(f"{tmp_path}/{part}") for part in ("cleaned", "quarantine"))
    assert spark_rows(set_aside.select(*negative.columns)) == spark_rows(negative)
    assert kept.count() + set_aside.count() == Feeds.load(spark, d).orders.count()
    found = jobs.silver_contract_violations(spark, d, f"{tmp_path}/violations")
    assert spark_rows(spark.read.parquet(f"{tmp_path}/violations").select(*found.columns)) == spark_rows(found)
