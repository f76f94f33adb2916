-- Records breaking the silver tables' not-null and length rules.
SELECT 'customer_feed' AS feed, CAST(customer_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'null:customer_id' AS rule FROM customer_feed WHERE customer_id IS NULL
UNION ALL
SELECT 'customer_feed' AS feed, CAST(customer_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'null:last_updated' AS rule FROM customer_feed WHERE last_updated IS NULL
UNION ALL
SELECT 'customer_feed' AS feed, CAST(customer_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'length:first_name' AS rule FROM customer_feed WHERE length(first_name) > 100
UNION ALL
SELECT 'customer_feed' AS feed, CAST(customer_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'length:last_name' AS rule FROM customer_feed WHERE length(last_name) > 100
UNION ALL
SELECT 'customer_feed' AS feed, CAST(customer_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'length:email' AS rule FROM customer_feed WHERE length(email) > 255
UNION ALL
SELECT 'customer_feed' AS feed, CAST(customer_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'length:city' AS rule FROM customer_feed WHERE length(city) > 100
UNION ALL
SELECT 'customer_feed' AS feed, CAST(customer_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'length:country' AS rule FROM customer_feed WHERE length(country) > 100
UNION ALL
SELECT 'customer_feed' AS feed, CAST(customer_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'length:customer_segment' AS rule FROM customer_feed WHERE length(customer_segment) > 20
UNION ALL
SELECT 'product_feed' AS feed, CAST(product_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'null:product_id' AS rule FROM product_feed WHERE product_id IS NULL
UNION ALL
SELECT 'product_feed' AS feed, CAST(product_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'null:last_updated' AS rule FROM product_feed WHERE last_updated IS NULL
UNION ALL
SELECT 'product_feed' AS feed, CAST(product_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'length:product_name' AS rule FROM product_feed WHERE length(product_name) > 255
UNION ALL
SELECT 'product_feed' AS feed, CAST(product_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'length:category' AS rule FROM product_feed WHERE length(category) > 100
UNION ALL
SELECT 'order_feed' AS feed, CAST(order_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'null:order_id' AS rule FROM order_feed WHERE order_id IS NULL
UNION ALL
SELECT 'order_feed' AS feed, CAST(order_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'null:created_at' AS rule FROM order_feed WHERE created_at IS NULL
UNION ALL
SELECT 'order_feed' AS feed, CAST(order_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'length:order_status' AS rule FROM order_feed WHERE length(order_status) > 20
UNION ALL
SELECT 'order_feed' AS feed, CAST(order_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'length:payment_method' AS rule FROM order_feed WHERE length(payment_method) > 50
UNION ALL
SELECT 'order_item_feed' AS feed, CAST(order_item_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'null:order_item_id' AS rule FROM order_item_feed WHERE order_item_id IS NULL
UNION ALL
SELECT 'order_item_feed' AS feed, CAST(order_item_id AS BIGINT) AS business_id, ingestion_timestamp, source_file, 'null:order_id' AS rule FROM order_item_feed WHERE order_id IS NULL
