"""The set-based history jobs equal a literal run-by-run replay."""

import pytest

from tidemark import jobs
from tests import brute
from tests.compare import normalize_rows, spark_rows
from tests.conftest import data_dir

CUSTOMER_OUT = ["customer_key", "customer_id", *brute.TEXTS, "effective_from_date", "effective_to_date",
                "is_current"]
PRODUCT_OUT = ["product_key", "product_id", "product_name", "category", "price", "cost", "supplier_id",
               "effective_from_date", "effective_to_date", "is_current"]
ORDER_OUT = ["order_sk", "order_id", "customer_key", "order_date", "status_key", "order_status", "total_amount",
             "payment_method", "created_at", "effective_from_timestamp", "effective_to_timestamp", "is_current"]


def _rows(versions, cols):
    return normalize_rows([tuple(v["_key"] if c in ("customer_key", "product_key") else v[c] for c in cols)
                           for v in versions])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_customer_history_equals_run_by_run_replay(spark, tables):
    d = data_dir(tables)
    versions, _ = brute.customer_history(d)
    assert spark_rows(jobs.silver_customers_history(spark, d)) == _rows(versions, CUSTOMER_OUT)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_product_history_equals_run_by_run_replay(spark, tables):
    d = data_dir(tables)
    versions, _ = brute.product_history(d)
    assert spark_rows(jobs.silver_products_history(spark, d)) == _rows(versions, PRODUCT_OUT)


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_order_history_equals_run_by_run_replay(spark, tables):
    d = data_dir(tables)
    want = normalize_rows([tuple(v[c] for c in ORDER_OUT) for v in brute.order_history(d)])
    assert spark_rows(jobs.silver_orders_history(spark, d)) == want


def test_history_has_one_current_version_per_customer(spark):
    h = jobs.silver_customers_history(spark, data_dir("odd"))
    assert h.groupBy("customer_id").agg({"is_current": "count"}).count() == h.select("customer_id").distinct().count()
    assert h.where("is_current").groupBy("customer_id").count().where("count <> 1").count() == 0
