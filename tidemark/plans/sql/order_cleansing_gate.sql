-- Received order records, cleaned, with their copies and the rules they break.
WITH r AS (
  SELECT order_id, customer_id, order_date, order_status, total_amount, payment_method, created_at, count(*) AS copies
  FROM order_feed GROUP BY ALL)
SELECT order_id, customer_id, order_date,
  CASE WHEN order_status IN ('NEW', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURN') THEN order_status ELSE 'UNKNOWN' END AS order_status,
  total_amount, coalesce(payment_method, 'UNKNOWN') AS payment_method, created_at, copies,
  list_filter([
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN created_at IS NULL THEN 'null_created_at' END,
    CASE WHEN length(payment_method) > 50 THEN 'long_payment_method' END,
    CASE WHEN total_amount < 0 THEN 'negative_amount' END,
    CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END
  ], lambda rule: rule IS NOT NULL) AS broken_rules
FROM r
