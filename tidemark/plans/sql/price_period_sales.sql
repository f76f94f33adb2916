-- Sales of every period in which a product's price stayed the same.
WITH k AS (
  SELECT * FROM product_feed WHERE product_id IS NOT NULL AND last_updated IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, last_updated ORDER BY ingestion_timestamp DESC, source_file DESC, product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST, supplier_id DESC NULLS LAST) = 1),
starts AS (
  SELECT product_id, last_updated AS period_from, price FROM k
  QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY last_updated)),
periods AS (SELECT *, lead(period_from) OVER (PARTITION BY product_id ORDER BY period_from) AS period_to FROM starts),
o AS (
  SELECT * FROM order_feed WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, source_file DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST) = 1),
f AS (
  SELECT * FROM order_item_feed WHERE order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_timestamp, source_file DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_percent DESC NULLS LAST) = 1),
l AS (
  SELECT f.product_id, o.created_at, coalesce(f.quantity, 0) AS qty,
    CASE WHEN f.quantity IS NULL OR f.unit_price IS NULL OR f.discount_percent IS NULL THEN CAST(0 AS DECIMAL(10,2)) ELSE CAST(round(CAST(f.quantity AS DECIMAL(20,0)) * f.unit_price * (100 - f.discount_percent) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(10,2)) END AS lt
  FROM f JOIN o ON f.order_id = o.order_id
  WHERE o.order_date IS NOT NULL AND NOT coalesce(upper(o.order_status) = 'CANCELLED', false)),
s AS (
  SELECT p.*, coalesce(p.period_to, (SELECT max(created_at) FROM l)) AS until, count(l.product_id) AS lines, coalesce(sum(qty), 0) AS units, coalesce(sum(lt), 0) AS revenue
  FROM periods p LEFT JOIN l ON l.product_id = p.product_id AND l.created_at >= p.period_from AND (p.period_to IS NULL OR l.created_at < p.period_to)
  GROUP BY ALL)
SELECT product_id, period_from, period_to, price, lines, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(18,2)) AS revenue,
  CASE WHEN until > period_from THEN CAST(units AS BIGINT) / ((epoch_us(until) - epoch_us(period_from)) / 86400000000.0) END AS units_per_day
FROM s
