-- Line records whose order or product was never received.
WITH o AS (SELECT DISTINCT order_id FROM order_feed WHERE order_id IS NOT NULL),
p AS (SELECT DISTINCT product_id FROM product_feed WHERE product_id IS NOT NULL),
f AS (
  SELECT i.*, i.order_id IS NOT NULL AND o.order_id IS NULL AS no_order,
         i.product_id IS NOT NULL AND p.product_id IS NULL AS no_product
  FROM order_item_feed i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN p ON i.product_id = p.product_id)
SELECT order_item_id, order_id, product_id, ingestion_timestamp, source_file,
  CASE WHEN no_order AND no_product THEN 'both' WHEN no_order THEN 'order' ELSE 'product' END AS missing
FROM f WHERE no_order OR no_product
