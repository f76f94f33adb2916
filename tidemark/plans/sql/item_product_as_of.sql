-- Each line priced and costed with the product record valid on its order date.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, source_file DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, created_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1),
first_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_timestamp ASC, source_file DESC, order_item_id DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_percent DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM order_item_feed WHERE order_item_id IS NOT NULL) WHERE rn = 1),
l AS (SELECT f.order_item_id, f.order_id, f.product_id, o.order_date, f.quantity, CASE WHEN f.quantity IS NULL OR f.unit_price IS NULL OR f.discount_percent IS NULL THEN CAST(0 AS DECIMAL(10,2)) ELSE CAST(round(CAST(f.quantity AS DECIMAL(20,0)) * f.unit_price * (100 - f.discount_percent) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(10,2)) END AS line_total
      FROM first_lines f JOIN o ON f.order_id = o.order_id),
cand AS (
  SELECT l.*, p.price AS price_at_order, p.cost AS cost_at_order,
    row_number() OVER (PARTITION BY l.order_item_id ORDER BY p.last_updated DESC NULLS LAST, p.ingestion_timestamp DESC NULLS LAST,
      p.source_file DESC NULLS LAST, p.product_id DESC NULLS LAST, p.product_name DESC NULLS LAST, p.category DESC NULLS LAST, p.price DESC NULLS LAST, p.cost DESC NULLS LAST, p.supplier_id DESC NULLS LAST, p.last_updated DESC NULLS LAST, p.ingestion_timestamp DESC NULLS LAST, p.source_file DESC NULLS LAST) AS rn
  FROM l LEFT JOIN product_feed p ON p.product_id = l.product_id AND p.last_updated IS NOT NULL
    AND p.last_updated < CAST(l.order_date + INTERVAL 1 DAY AS TIMESTAMP))
SELECT order_item_id, order_id, product_id, order_date, price_at_order, cost_at_order, line_total,
  CAST(line_total - cost_at_order * quantity AS DECIMAL(18,2)) AS line_profit
FROM cand WHERE rn = 1
