-- Orders of each first-order cohort in every month since, months without orders included.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST,
    source_file DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST,
    total_amount DESC NULLS LAST, payment_method DESC NULLS LAST) AS rn
  FROM order_feed WHERE order_id IS NOT NULL),
kept AS (
  SELECT customer_id, date_trunc('month', order_date)::DATE AS month, coalesce(total_amount, 0) AS amount
  FROM ranked
  WHERE rn = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND upper(order_status) IS DISTINCT FROM 'CANCELLED'),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM kept GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_customers, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM kept)) + 1)) AS months_since
  FROM sizes),
active AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(DISTINCT customer_id) AS customers,
    count(*) AS orders, sum(amount) AS revenue
  FROM kept JOIN cohorts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, cohort_customers, coalesce(customers, 0) AS active_customers,
  coalesce(orders, 0) AS orders, coalesce(revenue, 0)::DECIMAL(18,2) AS revenue,
  ((coalesce(customers, 0) * 100000 // cohort_customers + 5) // 10 / 10000)::DECIMAL(10,4) AS retention
FROM grid LEFT JOIN active USING (cohort_month, months_since)
