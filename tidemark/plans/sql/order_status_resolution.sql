-- Status lookup key and standard name per current order.
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, created_at DESC NULLS LAST, source_file DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, order_status DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, created_at DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1),
lookup(name, k) AS (VALUES ('NEW', 1), ('PROCESSING', 2), ('SHIPPED', 3), ('DELIVERED', 4), ('CANCELLED', 5), ('RETURN', 6))
SELECT order_id, order_status, CAST(coalesce(k, -1) AS BIGINT) AS status_key, coalesce(name, 'UNKNOWN') AS standard_status
FROM l LEFT JOIN lookup ON l.order_status = lookup.name
