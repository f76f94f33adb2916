-- Moves between standardized statuses over each order's records.
WITH s AS (
  SELECT order_id, CASE WHEN order_status IS NULL OR trim(order_status, ' ') = '' THEN 'UNKNOWN' ELSE upper(trim(order_status, ' ')) END AS status,
    lag(CASE WHEN order_status IS NULL OR trim(order_status, ' ') = '' THEN 'UNKNOWN' ELSE upper(trim(order_status, ' ')) END) OVER (PARTITION BY order_id ORDER BY ingestion_timestamp ASC, created_at ASC NULLS FIRST, source_file ASC NULLS FIRST, order_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, order_date ASC NULLS FIRST, order_status ASC NULLS FIRST, total_amount ASC NULLS FIRST, payment_method ASC NULLS FIRST, created_at ASC NULLS FIRST, ingestion_timestamp ASC NULLS FIRST, source_file ASC NULLS FIRST) AS prev
  FROM order_feed WHERE order_id IS NOT NULL)
SELECT prev AS from_status, status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM s WHERE prev IS NOT NULL AND prev <> status GROUP BY 1, 2
