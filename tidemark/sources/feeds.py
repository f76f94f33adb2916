"""The four loaded feed tables and the landing table.

Each feed table holds one row per received record, typed as loaded, with two
audit columns: ``ingestion_timestamp`` (one value per daily load) and
``source_file`` (the extract's base name).  Nothing is deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CUSTOMERS = "customer_feed"
PRODUCTS = "product_feed"
ORDERS = "order_feed"
ITEMS = "order_item_feed"
LANDED = "landed_lines"
PARTNERS = "partner_lines"

FEED_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS)

# Business key of each feed: its first column.
BUSINESS_KEY = {
    CUSTOMERS: "customer_id",
    PRODUCTS: "product_id",
    ORDERS: "order_id",
    ITEMS: "order_item_id",
}

# Source columns of each feed, in file order (the audit columns follow).
SOURCE_COLUMNS = {
    CUSTOMERS: ["customer_id", "first_name", "last_name", "email", "city", "country",
                "customer_segment", "last_updated"],
    PRODUCTS: ["product_id", "product_name", "category", "price", "cost", "supplier_id",
               "last_updated"],
    ORDERS: ["order_id", "customer_id", "order_date", "order_status", "total_amount",
             "payment_method", "created_at"],
    ITEMS: ["order_item_id", "order_id", "product_id", "quantity", "unit_price",
            "discount_percent"],
}

AUDIT_COLUMNS = ["ingestion_timestamp", "source_file"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Feeds:
    """The loaded feeds, as DataFrames, in file column order."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Feeds":
        def read(name: str) -> DataFrame:
            return read_table(spark, tables_dir, name).select(*SOURCE_COLUMNS[name], *AUDIT_COLUMNS)

        return cls(read(CUSTOMERS), read(PRODUCTS), read(ORDERS), read(ITEMS))

    def by_table(self) -> dict[str, DataFrame]:
        return {CUSTOMERS: self.customers, PRODUCTS: self.products,
                ORDERS: self.orders, ITEMS: self.items}


def read_landed(spark: SparkSession, tables_dir: str, landing: str = LANDED) -> DataFrame:
    return read_table(spark, tables_dir, landing).select("source_file", "line_number", "line")
