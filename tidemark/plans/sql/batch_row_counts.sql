-- Rows, extracts and keys of every load of each feed.
SELECT 'customer_feed' AS feed, ingestion_timestamp, count(*) AS rows, count(DISTINCT source_file) AS files,
  count(DISTINCT customer_id) AS keys, count(*) FILTER (WHERE customer_id IS NULL) AS null_keys
FROM customer_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'product_feed' AS feed, ingestion_timestamp, count(*) AS rows, count(DISTINCT source_file) AS files,
  count(DISTINCT product_id) AS keys, count(*) FILTER (WHERE product_id IS NULL) AS null_keys
FROM product_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_feed' AS feed, ingestion_timestamp, count(*) AS rows, count(DISTINCT source_file) AS files,
  count(DISTINCT order_id) AS keys, count(*) FILTER (WHERE order_id IS NULL) AS null_keys
FROM order_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_item_feed' AS feed, ingestion_timestamp, count(*) AS rows, count(DISTINCT source_file) AS files,
  count(DISTINCT order_item_id) AS keys, count(*) FILTER (WHERE order_item_id IS NULL) AS null_keys
FROM order_item_feed GROUP BY ingestion_timestamp
