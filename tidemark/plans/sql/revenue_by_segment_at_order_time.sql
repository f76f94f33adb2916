-- Monthly revenue per segment as of each order's creation time.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, source_file DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, created_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1),
live AS (SELECT * FROM o WHERE order_date IS NOT NULL AND created_at IS NOT NULL AND NOT coalesce(upper(order_status) = 'CANCELLED', false)),
cand AS (
  SELECT live.order_id, live.customer_id, live.order_date, live.total_amount, upper(trim(c.customer_segment, ' ')) AS seg,
    row_number() OVER (PARTITION BY live.order_id ORDER BY c.last_updated DESC NULLS LAST, c.ingestion_timestamp DESC NULLS LAST,
      c.source_file DESC NULLS LAST, c.customer_id DESC NULLS LAST, c.first_name DESC NULLS LAST, c.last_name DESC NULLS LAST, c.email DESC NULLS LAST, c.city DESC NULLS LAST, c.country DESC NULLS LAST, c.customer_segment DESC NULLS LAST, c.last_updated DESC NULLS LAST, c.ingestion_timestamp DESC NULLS LAST, c.source_file DESC NULLS LAST) AS rn
  FROM live LEFT JOIN customer_feed c ON c.customer_id = live.customer_id AND c.last_updated IS NOT NULL AND c.last_updated <= live.created_at)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(seg, 'UNKNOWN') AS segment, count(*) AS orders,
  count(DISTINCT customer_id) AS customers, CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(18,2)) AS revenue
FROM cand WHERE rn = 1 GROUP BY 1, 2
