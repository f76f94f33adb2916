-- Business keys repeated within one load, with distinct contents.
SELECT 'customer_feed' AS feed, ingestion_timestamp, customer_id AS business_id, sum(n) AS records, count(*) AS contents
FROM (SELECT ingestion_timestamp, customer_id, first_name, last_name, email, city, country, customer_segment, last_updated, count(*) AS n FROM customer_feed WHERE customer_id IS NOT NULL
      GROUP BY ingestion_timestamp, customer_id, first_name, last_name, email, city, country, customer_segment, last_updated) GROUP BY ingestion_timestamp, customer_id HAVING sum(n) >= 2
UNION ALL
SELECT 'product_feed' AS feed, ingestion_timestamp, product_id AS business_id, sum(n) AS records, count(*) AS contents
FROM (SELECT ingestion_timestamp, product_id, product_name, category, price, cost, supplier_id, last_updated, count(*) AS n FROM product_feed WHERE product_id IS NOT NULL
      GROUP BY ingestion_timestamp, product_id, product_name, category, price, cost, supplier_id, last_updated) GROUP BY ingestion_timestamp, product_id HAVING sum(n) >= 2
UNION ALL
SELECT 'order_feed' AS feed, ingestion_timestamp, order_id AS business_id, sum(n) AS records, count(*) AS contents
FROM (SELECT ingestion_timestamp, order_id, customer_id, order_date, order_status, total_amount, payment_method, created_at, count(*) AS n FROM order_feed WHERE order_id IS NOT NULL
      GROUP BY ingestion_timestamp, order_id, customer_id, order_date, order_status, total_amount, payment_method, created_at) GROUP BY ingestion_timestamp, order_id HAVING sum(n) >= 2
UNION ALL
SELECT 'order_item_feed' AS feed, ingestion_timestamp, order_item_id AS business_id, sum(n) AS records, count(*) AS contents
FROM (SELECT ingestion_timestamp, order_item_id, order_id, product_id, quantity, unit_price, discount_percent, count(*) AS n FROM order_item_feed WHERE order_item_id IS NOT NULL
      GROUP BY ingestion_timestamp, order_item_id, order_id, product_id, quantity, unit_price, discount_percent) GROUP BY ingestion_timestamp, order_item_id HAVING sum(n) >= 2
