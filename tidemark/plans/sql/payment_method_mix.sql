-- Monthly orders, revenue and share per payment method.
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, source_file DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, created_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1),
m AS (
  SELECT date_trunc('month', order_date) AS month,
    CASE WHEN payment_method IS NULL OR trim(payment_method, ' ') = '' THEN 'UNKNOWN' ELSE upper(trim(payment_method, ' ')) END AS method,
    CASE WHEN coalesce(upper(order_status) = 'CANCELLED', false) THEN NULL ELSE coalesce(total_amount, 0) END AS live_amount
  FROM l WHERE order_date IS NOT NULL),
g AS (SELECT month, method, count(*) AS orders, coalesce(sum(live_amount), 0) AS revenue FROM m GROUP BY 1, 2)
SELECT CAST(month AS DATE) AS month, method, orders, CAST(revenue AS DECIMAL(18,2)) AS revenue,
  CAST((CAST(sign(orders) * sign(sum(orders) OVER (PARTITION BY month)) * ((abs(CAST((orders)*1000 AS HUGEINT)) * 20000 + abs(CAST((sum(orders) OVER (PARTITION BY month))*1000 AS HUGEINT))) // (2 * abs(CAST((sum(orders) OVER (PARTITION BY month))*1000 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4))) AS DECIMAL(10,4)) AS order_share
FROM g
