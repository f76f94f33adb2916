-- Each current order's customer resolved against known customers.
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, source_file DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, created_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1),
c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC, last_updated DESC NULLS LAST, source_file DESC, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, customer_segment DESC NULLS LAST, last_updated DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT l.order_id, l.customer_id, CAST(CASE WHEN c.customer_id IS NULL THEN -1 ELSE l.customer_id END AS BIGINT) AS resolved_customer_id,
  c.customer_segment
FROM l LEFT JOIN c ON l.customer_id = c.customer_id
