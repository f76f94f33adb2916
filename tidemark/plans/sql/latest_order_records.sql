-- Most recently received record of every order.
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, source_file DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, created_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT order_id, customer_id, order_date, order_status, total_amount, payment_method, created_at, ingestion_timestamp, source_file FROM l
