-- Current orders and amounts per order date and standard status.
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, source_file DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, created_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1)
SELECT order_date, CASE WHEN order_status IS NULL OR trim(order_status, ' ') = '' THEN 'UNKNOWN' ELSE upper(trim(order_status, ' ')) END AS status, count(*) AS orders, CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(18,2)) AS amount
FROM l WHERE order_date IS NOT NULL GROUP BY 1, 2
