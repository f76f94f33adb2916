"""Record-level views of the feeds: latest records, increments past a mark,
point-in-time catalogue, key resolution, hashes and line amounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import (customer_change_hash, empty_mark, gross_amount, line_total,
                                            status_key, status_name)
from tidemark.operators.latest import greater_row, pick_one
from tidemark.plans.current import current_orders, latest_customers
from tidemark.sources.feeds import Feeds


def latest_customer_records(feeds: Feeds) -> DataFrame:
    """Most recently received record of every customer.  Arrival wins over
    ``last_updated``: a late, older record received last is chosen."""
    return latest_customers(feeds.customers)


def latest_order_records(feeds: Feeds) -> DataFrame:
    """Most recently received record of every order, its current state."""
    return current_orders(feeds.orders, by_created_at=True)


def _mark(mark: dt.datetime | None):
    return empty_mark() if mark is None else F.lit(mark).cast("timestamp_ntz")


def customer_records_since_mark(feeds: Feeds, mark: dt.datetime | None) -> DataFrame:
    """The increment a history run processes: records loaded strictly after
    ``mark`` (none given: everything), one latest record per customer."""
    since = feeds.customers.where(F.col("ingestion_timestamp") > _mark(mark))
    return latest_customers(since)


def product_catalog_as_of(feeds: Feeds, as_of: dt.datetime) -> DataFrame:
    """Each product's record in force at ``as_of``: greatest ``last_updated``
    at or before it, ties to the later load, greater file, greater row."""
    p = feeds.products
    valid = p.where(F.col("product_id").isNotNull() & F.col("last_updated").isNotNull()
                    & (F.col("last_updated") <= F.lit(as_of).cast("timestamp_ntz")))
    order = [F.col("last_updated").desc(), F.col("ingestion_timestamp").desc(),
             F.col("source_file").desc_nulls_last()] + greater_row(p)
    return pick_one(valid, ["product_id"], order).select(
        "product_id", "product_name", "category", "price", "cost", "supplier_id", "last_updated")


def customer_change_hashes(feeds: Feeds) -> DataFrame:
    """Change-detection hash of every received customer record."""
    return feeds.customers.select("customer_id", "ingestion_timestamp", "source_file", "last_updated",
                                  customer_change_hash().alias("change_hash"))


def line_totals(feeds: Feeds) -> DataFrame:
    """Gross amount and discounted line total of every received line record."""
    return feeds.items.select("order_item_id", "ingestion_timestamp", gross_amount().alias("gross_amount"),
                              line_total().alias("line_total"))


def order_status_resolution(feeds: Feeds) -> DataFrame:
    """Status lookup key (exact text) and standardized name per current order."""
    cur = current_orders(feeds.orders, by_created_at=True)
    return cur.select("order_id", "order_status", status_key().alias("status_key")).withColumn(
        "standard_status", status_name("status_key"))


def order_customer_resolution(feeds: Feeds) -> DataFrame:
    """Resolve each current order's customer; unknown customers map to -1."""
    cur = current_orders(feeds.orders, by_created_at=True).select("order_id", "customer_id")
    known = latest_customers(feeds.customers).select(
        "customer_id", F.lit(True).alias("_known"), "customer_segment")
    joined = cur.join(known, "customer_id", "left")
    return joined.select(
        "order_id", "customer_id",
        F.when(F.col("_known"), F.col("customer_id")).otherwise(F.lit(-1)).cast("bigint").alias(
            "resolved_customer_id"),
        "customer_segment")
