"""Current state of each entity, derived from the raw feeds.

* current order: the most recently received record of an order;
* line: the first received record of an order line (later corrections and
  repeats are ignored, as the line table is insert-only);
* latest customer or product record: the most recently received one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import first_per_key, latest_per_key


def current_orders(orders: DataFrame, by_created_at: bool = True) -> DataFrame:
    """Latest record per order.  Ties on load time go to the later
    ``created_at`` when ``by_created_at``, then to the greater file name."""
    return latest_per_key(orders, "order_id", "created_at" if by_created_at else None)


def first_lines(items: DataFrame) -> DataFrame:
    """First received record per order line."""
    return first_per_key(items, "order_item_id")


def latest_customers(customers: DataFrame) -> DataFrame:
    return latest_per_key(customers, "customer_id", "last_updated")


def latest_products(products: DataFrame) -> DataFrame:
    return latest_per_key(products, "product_id", "last_updated")
