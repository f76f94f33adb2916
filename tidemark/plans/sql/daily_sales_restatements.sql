-- Figures of every order date after every load, keeping the loads that changed them.
WITH loads AS (SELECT DISTINCT ingestion_timestamp AS t FROM order_feed),
picks AS (
  SELECT * FROM order_feed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, ingestion_timestamp ORDER BY created_at DESC NULLS LAST,
    source_file DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST,
    total_amount DESC NULLS LAST, payment_method DESC NULLS LAST) = 1),
spans AS (
  SELECT *, lead(ingestion_timestamp) OVER (PARTITION BY order_id ORDER BY ingestion_timestamp) AS until
  FROM picks),
figures AS (
  SELECT d.order_date, t, count(s.order_id) AS orders, coalesce(sum(coalesce(s.total_amount, 0)) FILTER (s.order_id IS NOT NULL), 0) AS revenue
  FROM (SELECT DISTINCT order_date FROM order_feed WHERE order_date IS NOT NULL) d CROSS JOIN loads
  LEFT JOIN spans s ON s.order_date = d.order_date AND s.ingestion_timestamp <= t AND (until IS NULL OR until > t)
    AND upper(s.order_status) IS DISTINCT FROM 'CANCELLED'
  GROUP BY d.order_date, t),
changes AS (
  SELECT *, orders - lag(orders, 1, 0) OVER w AS order_change, revenue - coalesce(lag(revenue) OVER w, 0) AS revenue_change
  FROM figures WINDOW w AS (PARTITION BY order_date ORDER BY t))
SELECT order_date, t AS ingestion_timestamp, row_number() OVER (PARTITION BY order_date ORDER BY t) AS revision,
  orders, revenue::DECIMAL(18,2) AS revenue, revenue_change::DECIMAL(18,2) AS revenue_change
FROM changes WHERE order_change <> 0 OR revenue_change <> 0
