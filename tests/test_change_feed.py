"""The change feed of the silver tables against the tables themselves."""

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tests.brute import read
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_changes_add_up_to_the_tables(spark, tables):
    d = data_dir(tables)
    feed = jobs.silver_change_feed(spark, d).cache()
    for table, job, surrogate, key in (("customers", jobs.silver_customers_history, "customer_key", "customer_id"),
                                       ("products", jobs.silver_products_history, "product_key", "product_id"),
                                       ("orders", jobs.silver_orders_history, "order_sk", "order_id")):
        versions = job(spark, d)
        changes = feed.where(F.col("table_name") == table)
        opened = changes.where("change = 'opened'").select("version_key", "business_id")
        closed = changes.where("change = 'closed'").select("version_key", "business_id")
        assert spark_rows(opened) == spark_rows(versions.select(surrogate, key))
        assert spark_rows(closed) == spark_rows(versions.where("not is_current").select(surrogate, key))
        both = changes.groupBy("version_key").pivot("change", ["opened", "closed"]).agg(F.first("changed_on"))
        assert both.where("closed <= opened").count() == 0
    runs = {r.business_id: r.first for r in feed.where("table_name = 'orders'").groupBy("business_id").agg(F.min("changed_on").alias("first")).collect()}
    want: dict = {}
    for row in read(d, "order_item_feed"):
        if row["order_item_id"] is not None and row["order_id"] in runs:
            day = max(row["ingestion_timestamp"].date(), runs[row["order_id"]])
            want[row["order_item_id"]] = min(day, want.get(row["order_item_id"], day))
    assert {r.version_key: r.changed_on for r in feed.where("table_name = 'order_items'").collect()} == want
    feed.unpersist()


def test_cleansed_orders_are_written_apart(spark, tmp_path):
    d = data_dir("odd")
    judged = jobs.order_cleansing_gate(spark, d, str(tmp_path))
    clean, rest = (spark.read.parquet(str(tmp_path / name)) for name in ("clean_orders", "quarantined_orders"))
    assert clean.count() == judged.where("size(broken_rules) = 0").count() > 0
    assert rest.count() == judged.where("size(broken_rules) > 0").count() > 0
    assert clean.where("total_amount < 0 or order_id is null or created_at is null").count() == 0
    assert judged.agg(F.sum("copies")).first()[0] == len(read(d, "order_feed"))
