-- Pairs of products in the same order, with their lift.
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_item_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
bought AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
  orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN bought a ON a.product_id = product_a JOIN bought b ON b.product_id = product_b
