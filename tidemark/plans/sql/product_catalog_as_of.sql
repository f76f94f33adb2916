-- Each product's record in force at the latest product load time.
WITH a AS (SELECT max(ingestion_timestamp) AS as_of FROM product_feed),
k AS (
  SELECT p.*, row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC, ingestion_timestamp DESC, source_file DESC, product_id DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST, supplier_id DESC NULLS LAST, last_updated DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM product_feed p, a WHERE product_id IS NOT NULL AND last_updated IS NOT NULL AND last_updated <= a.as_of)
SELECT product_id, product_name, category, price, cost, supplier_id, last_updated FROM k WHERE rn = 1
