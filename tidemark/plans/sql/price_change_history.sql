-- Every price change per product in source-time order.
WITH k AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, last_updated ORDER BY ingestion_timestamp DESC, source_file DESC, product_id DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST, supplier_id DESC NULLS LAST, last_updated DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM product_feed WHERE product_id IS NOT NULL AND last_updated IS NOT NULL AND price IS NOT NULL) WHERE rn = 1),
s AS (SELECT product_id, last_updated, price, lag(price) OVER (PARTITION BY product_id ORDER BY last_updated) AS old_price FROM k)
SELECT product_id, last_updated AS changed_at, old_price, price AS new_price,
  CAST(CASE WHEN old_price = 0 THEN NULL ELSE (CAST(sign((price - old_price) * 100) * sign(old_price) * ((abs(CAST(((price - old_price) * 100)*1000 AS HUGEINT)) * 200 + abs(CAST((old_price)*1000 AS HUGEINT))) // (2 * abs(CAST((old_price)*1000 AS HUGEINT)))) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))) END AS DECIMAL(10,2)) AS change_pct
FROM s WHERE old_price IS NOT NULL AND old_price <> price
