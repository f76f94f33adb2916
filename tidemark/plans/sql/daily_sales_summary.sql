-- Daily sales KPIs per order date over current orders and their first-received lines.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, source_file DESC,
      order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST,
      total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1),
li AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_timestamp ASC, source_file DESC,
      order_item_id DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
      unit_price DESC NULLS LAST, discount_percent DESC NULLS LAST) AS rn
    FROM order_item_feed WHERE order_item_id IS NOT NULL) WHERE rn = 1),
o AS (
  SELECT order_id, order_date, total_amount,
         coalesce(upper(order_status) = 'CANCELLED', false) AS cancelled
  FROM cur WHERE order_date IS NOT NULL),
ol AS (
  SELECT order_id, sum(coalesce(quantity, 0)) AS units,
         sum(coalesce(CAST(quantity AS DECIMAL(20,0)) * unit_price, 0)) AS gross
  FROM li GROUP BY order_id),
d AS (
  SELECT o.order_date,
         count(*) AS total_orders,
         sum(CASE WHEN NOT cancelled THEN coalesce(total_amount, 0) END) AS revenue,
         sum(CASE WHEN NOT cancelled THEN coalesce(units, 0) END) AS units,
         sum(CASE WHEN NOT cancelled THEN coalesce(gross, 0) END) AS gross,
         sum(CASE WHEN NOT cancelled THEN 1 ELSE 0 END) AS live_orders,
         sum(CASE WHEN cancelled THEN 1 ELSE 0 END) AS cancelled_orders
  FROM o LEFT JOIN ol USING (order_id) GROUP BY o.order_date)
SELECT order_date,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(coalesce(units, 0) AS BIGINT) AS total_units_sold,
       CAST(CASE WHEN live_orders = 0 THEN 0
                 ELSE (CAST(sign(coalesce(gross, 0)) * sign(live_orders) * ((abs(CAST((coalesce(gross, 0))*1000 AS HUGEINT)) * 20000 + abs(CAST((live_orders)*1000 AS HUGEINT))) // (2 * abs(CAST((live_orders)*1000 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.0001 AS DECIMAL(5,4))) END AS DECIMAL(18,4)) AS avg_order_value,
       CAST(cancelled_orders AS BIGINT) AS cancelled_orders,
       CAST((CAST(sign(cancelled_orders * 100) * sign(total_orders) * ((abs(CAST((cancelled_orders * 100)*1000 AS HUGEINT)) * 2000 + abs(CAST((total_orders)*1000 AS HUGEINT))) // (2 * abs(CAST((total_orders)*1000 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.001 AS DECIMAL(4,3))) AS DECIMAL(10,3)) AS cancellation_rate
FROM d
