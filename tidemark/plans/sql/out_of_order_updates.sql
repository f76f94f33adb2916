-- Records that arrived after a newer record of the same key.
SELECT 'customer_feed' AS feed, r.customer_id AS business_id, r.last_updated, r.ingestion_timestamp,
  (SELECT max(e.last_updated) FROM customer_feed e WHERE e.customer_id = r.customer_id AND e.last_updated IS NOT NULL AND e.ingestion_timestamp < r.ingestion_timestamp) AS newest_before,
  CAST(floor((epoch_us(r.ingestion_timestamp) - epoch_us(r.last_updated)) / 60000000.0) AS BIGINT) AS lag_minutes
FROM customer_feed r WHERE r.customer_id IS NOT NULL AND r.last_updated IS NOT NULL
  AND (SELECT max(e.last_updated) FROM customer_feed e WHERE e.customer_id = r.customer_id AND e.last_updated IS NOT NULL AND e.ingestion_timestamp < r.ingestion_timestamp) > r.last_updated
UNION ALL
SELECT 'product_feed' AS feed, r.product_id AS business_id, r.last_updated, r.ingestion_timestamp,
  (SELECT max(e.last_updated) FROM product_feed e WHERE e.product_id = r.product_id AND e.last_updated IS NOT NULL AND e.ingestion_timestamp < r.ingestion_timestamp) AS newest_before,
  CAST(floor((epoch_us(r.ingestion_timestamp) - epoch_us(r.last_updated)) / 60000000.0) AS BIGINT) AS lag_minutes
FROM product_feed r WHERE r.product_id IS NOT NULL AND r.last_updated IS NOT NULL
  AND (SELECT max(e.last_updated) FROM product_feed e WHERE e.product_id = r.product_id AND e.last_updated IS NOT NULL AND e.ingestion_timestamp < r.ingestion_timestamp) > r.last_updated
