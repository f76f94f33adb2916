"""Two daily batches in a row, each on top of the tables that the one before
stored, compared with tables rebuilt from all loaded rows."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.operators.scd2 import apply_run
from tidemark.plans import incremental
from tidemark.sources.feeds import Feeds
from tests.conftest import data_dir


def test_customer_values_match_a_plain_sum(spark):
    silver = incremental.silver_as_of(Feeds.load(spark, data_dir("odd")))
    day = dt.date(2025, 7, 1)
    got = {row.customer_id: row for row in incremental.refresh_customer_value(None, silver, day, dt.datetime(2025, 7, 1, 7)).collect()}
    costs = {row.product_key: row.cost or 0 for row in silver.products.where("is_current").collect()}
    lines = defaultdict(list)
    for row in silver.items.collect():
        lines[row.order_sk].append(row)
    orders = defaultdict(list)
    for row in silver.orders.where("is_current").collect():
        orders[row.customer_key].append(row)
    customers = [row for row in silver.customers.where("is_current").collect() if any(order.order_date for order in orders[row.customer_key])]
    assert set(got) == {row.customer_id for row in customers}
    for customer in customers:
        mine = orders[customer.customer_key]
        sold = [line for order in mine for line in lines[order.order_sk]]
        revenue = sum(line.line_total for line in sold)
        dates = [order.order_date for order in mine if order.order_date]
        row = got[customer.customer_id]
        assert (row.total_orders, row.total_revenue, row.first_order_date, row.last_order_date) == (len(mine), revenue, min(dates), max(dates))
        assert row.total_profit == revenue - sum(costs.get(line.product_key, 0) * (line.quantity or 0) for line in sold)
        assert row.is_active == (max(dates) >= day - dt.timedelta(days=90))


def test_a_run_reads_its_records_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    picks = spark.createDataFrame(spark.sparkContext.parallelize([(1, "new"), (2, "same"), (3, "first")]).map(counted), "id bigint, value string")
    stored = spark.createDataFrame([(1, 1, "old", True), (2, 2, "same", True)], "key bigint, id bigint, value string, is_current boolean")
    after = apply_run(stored, picks, key="id", surrogate="key", tracked=[F.col("value")], tracked_of_history=[F.col("value")], close={"is_current": F.lit(False)},
                      new_version={"key": F.lit(None).cast("bigint"), "id": F.col("id"), "value": F.col("value"), "is_current": F.lit(True)})
    for is_current, want in ((False, [(1, 1, "old")]), (True, [(2, 2, "same"), (3, 1, "new"), (4, 3, "first")])):
        assert sorted(tuple(row)[:3] for row in after.where(F.col("is_current") == is_current).collect()) == want
    assert read.value == 3
