-- Products with first-received lines loaded since the empty mark.
WITH first_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_timestamp ASC, source_file DESC, order_item_id DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_percent DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM order_item_feed WHERE order_item_id IS NOT NULL) WHERE rn = 1)
SELECT product_id, count(*) FILTER (WHERE ingestion_timestamp >= TIMESTAMP '1900-01-01 00:00:00') AS new_lines, count(*) AS all_lines
FROM first_lines WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) FILTER (WHERE ingestion_timestamp >= TIMESTAMP '1900-01-01 00:00:00') > 0
