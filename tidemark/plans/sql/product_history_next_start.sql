-- Product history by source change time, each version ending where the next begins.
WITH k AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, last_updated ORDER BY ingestion_timestamp DESC, source_file DESC,
      product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST, cost DESC NULLS LAST, supplier_id DESC NULLS LAST) AS rn
    FROM product_feed WHERE product_id IS NOT NULL AND last_updated IS NOT NULL) WHERE rn = 1),
m AS (SELECT *, row_number() OVER w AS n, lag(coalesce(lower(trim(product_name, ' ')), '')) OVER w AS name_before,
    lag(coalesce(lower(trim(category, ' ')), '')) OVER w AS category_before, lag(price) OVER w AS price_before,
    lag(cost) OVER w AS cost_before, lag(supplier_id) OVER w AS supplier_before
  FROM k WINDOW w AS (PARTITION BY product_id ORDER BY last_updated)),
v AS (SELECT * FROM m WHERE n = 1 OR name_before <> coalesce(lower(trim(product_name, ' ')), '')
    OR category_before <> coalesce(lower(trim(category, ' ')), '') OR price_before IS DISTINCT FROM price
    OR cost_before IS DISTINCT FROM cost OR supplier_before IS DISTINCT FROM supplier_id)
SELECT product_id, product_name, category, price, cost, supplier_id, last_updated AS valid_from,
  lead(last_updated) OVER (PARTITION BY product_id ORDER BY last_updated) AS valid_to,
  lead(last_updated) OVER (PARTITION BY product_id ORDER BY last_updated) IS NULL AS is_current
FROM v
