-- Records received more than once with identical content.
SELECT 'customer_feed' AS feed, CAST(customer_id AS BIGINT) AS business_id, count(*) AS copies, count(DISTINCT source_file) AS files,
  min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM customer_feed GROUP BY customer_id, first_name, last_name, email, city, country, customer_segment, last_updated HAVING count(*) >= 2
UNION ALL
SELECT 'product_feed' AS feed, CAST(product_id AS BIGINT) AS business_id, count(*) AS copies, count(DISTINCT source_file) AS files,
  min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM product_feed GROUP BY product_id, product_name, category, price, cost, supplier_id, last_updated HAVING count(*) >= 2
UNION ALL
SELECT 'order_feed' AS feed, CAST(order_id AS BIGINT) AS business_id, count(*) AS copies, count(DISTINCT source_file) AS files,
  min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM order_feed GROUP BY order_id, customer_id, order_date, order_status, total_amount, payment_method, created_at HAVING count(*) >= 2
UNION ALL
SELECT 'order_item_feed' AS feed, CAST(order_item_id AS BIGINT) AS business_id, count(*) AS copies, count(DISTINCT source_file) AS files,
  min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM order_item_feed GROUP BY order_item_id, order_id, product_id, quantity, unit_price, discount_percent HAVING count(*) >= 2
