-- Latest load time and source time per feed.
SELECT 'customer_feed' AS feed, coalesce(max(ingestion_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS max_ingestion_timestamp,
  max(last_updated) AS max_source_time, count(*) AS rows FROM customer_feed
UNION ALL
SELECT 'product_feed' AS feed, coalesce(max(ingestion_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS max_ingestion_timestamp,
  max(last_updated) AS max_source_time, count(*) AS rows FROM product_feed
UNION ALL
SELECT 'order_feed' AS feed, coalesce(max(ingestion_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS max_ingestion_timestamp,
  max(created_at) AS max_source_time, count(*) AS rows FROM order_feed
UNION ALL
SELECT 'order_item_feed' AS feed, coalesce(max(ingestion_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS max_ingestion_timestamp,
  CAST(NULL AS TIMESTAMP) AS max_source_time, count(*) AS rows FROM order_item_feed
