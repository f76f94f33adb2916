-- Rows and NULL values per feed, load and column.
SELECT 'customer_feed' AS feed, ingestion_timestamp, 'customer_id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM customer_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'customer_feed' AS feed, ingestion_timestamp, 'first_name' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE first_name IS NULL) AS nulls FROM customer_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'customer_feed' AS feed, ingestion_timestamp, 'last_name' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE last_name IS NULL) AS nulls FROM customer_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'customer_feed' AS feed, ingestion_timestamp, 'email' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE email IS NULL) AS nulls FROM customer_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'customer_feed' AS feed, ingestion_timestamp, 'city' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE city IS NULL) AS nulls FROM customer_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'customer_feed' AS feed, ingestion_timestamp, 'country' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE country IS NULL) AS nulls FROM customer_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'customer_feed' AS feed, ingestion_timestamp, 'customer_segment' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE customer_segment IS NULL) AS nulls FROM customer_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'customer_feed' AS feed, ingestion_timestamp, 'last_updated' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE last_updated IS NULL) AS nulls FROM customer_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'product_feed' AS feed, ingestion_timestamp, 'product_id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE product_id IS NULL) AS nulls FROM product_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'product_feed' AS feed, ingestion_timestamp, 'product_name' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE product_name IS NULL) AS nulls FROM product_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'product_feed' AS feed, ingestion_timestamp, 'category' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE category IS NULL) AS nulls FROM product_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'product_feed' AS feed, ingestion_timestamp, 'price' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE price IS NULL) AS nulls FROM product_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'product_feed' AS feed, ingestion_timestamp, 'cost' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE cost IS NULL) AS nulls FROM product_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'product_feed' AS feed, ingestion_timestamp, 'supplier_id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE supplier_id IS NULL) AS nulls FROM product_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'product_feed' AS feed, ingestion_timestamp, 'last_updated' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE last_updated IS NULL) AS nulls FROM product_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_feed' AS feed, ingestion_timestamp, 'order_id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM order_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_feed' AS feed, ingestion_timestamp, 'customer_id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE customer_id IS NULL) AS nulls FROM order_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_feed' AS feed, ingestion_timestamp, 'order_date' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE order_date IS NULL) AS nulls FROM order_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_feed' AS feed, ingestion_timestamp, 'order_status' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE order_status IS NULL) AS nulls FROM order_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_feed' AS feed, ingestion_timestamp, 'total_amount' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE total_amount IS NULL) AS nulls FROM order_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_feed' AS feed, ingestion_timestamp, 'payment_method' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE payment_method IS NULL) AS nulls FROM order_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_feed' AS feed, ingestion_timestamp, 'created_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE created_at IS NULL) AS nulls FROM order_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_item_feed' AS feed, ingestion_timestamp, 'order_item_id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE order_item_id IS NULL) AS nulls FROM order_item_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_item_feed' AS feed, ingestion_timestamp, 'order_id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM order_item_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_item_feed' AS feed, ingestion_timestamp, 'product_id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE product_id IS NULL) AS nulls FROM order_item_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_item_feed' AS feed, ingestion_timestamp, 'quantity' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE quantity IS NULL) AS nulls FROM order_item_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_item_feed' AS feed, ingestion_timestamp, 'unit_price' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE unit_price IS NULL) AS nulls FROM order_item_feed GROUP BY ingestion_timestamp
UNION ALL
SELECT 'order_item_feed' AS feed, ingestion_timestamp, 'discount_percent' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE discount_percent IS NULL) AS nulls FROM order_item_feed GROUP BY ingestion_timestamp
