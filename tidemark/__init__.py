"""tidemark: an order-analytics pipeline on Spark.

Daily CSV extracts of orders, order lines, customers and products are loaded
once into typed bronze tables, kept as type-2 history in silver tables, and
rolled up into KPI tables (daily sales, customer lifetime value, product
performance, customer segment trends).  Every step is a DataFrame
transformation, so Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
