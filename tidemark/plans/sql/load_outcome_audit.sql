-- Outcome of every customer, product and order record in the history run of its load date.
WITH records AS (
  SELECT 'customer_feed' AS feed, ingestion_timestamp, source_file, customer_id AS id, last_updated AS changed,
    customer_id IS NOT NULL AND last_updated IS NOT NULL AS usable,
    md5(concat_ws('|', coalesce(lower(trim(first_name)), ''), coalesce(lower(trim(last_name)), ''),
      coalesce(lower(trim(email)), ''), coalesce(lower(trim(city)), ''), coalesce(lower(trim(country)), ''),
      coalesce(lower(trim(customer_segment)), ''))) AS tracked,
    row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, city NULLS FIRST,
      country NULLS FIRST, customer_segment NULLS FIRST) AS greater
  FROM customer_feed
  UNION ALL
  SELECT 'product_feed', ingestion_timestamp, source_file, product_id, last_updated,
    product_id IS NOT NULL AND last_updated IS NOT NULL,
    md5(concat_ws('|', coalesce(lower(trim(product_name)), ''), coalesce(lower(trim(category)), ''),
      coalesce(price::VARCHAR, '-'), coalesce(cost::VARCHAR, '-'), coalesce(supplier_id::VARCHAR, '-'))),
    row_number() OVER (ORDER BY product_name NULLS FIRST, category NULLS FIRST, price NULLS FIRST, cost NULLS FIRST,
      supplier_id NULLS FIRST)
  FROM product_feed
  UNION ALL
  SELECT 'order_feed', ingestion_timestamp, source_file, order_id, created_at,
    order_id IS NOT NULL AND created_at IS NOT NULL AND coalesce(length(order_status) <= 20, true),
    md5(concat_ws('|', coalesce(order_date::VARCHAR, '-'), coalesce('=' || order_status, '-'),
      coalesce(total_amount::VARCHAR, '-'), coalesce('=' || payment_method, '-'))),
    row_number() OVER (ORDER BY customer_id NULLS FIRST, order_date NULLS FIRST, order_status NULLS FIRST,
      total_amount NULLS FIRST, payment_method NULLS FIRST)
  FROM order_feed),
picked AS (
  SELECT *, ingestion_timestamp::DATE AS run_date, usable AND row_number() OVER (
    PARTITION BY feed, usable, id, ingestion_timestamp::DATE
    ORDER BY ingestion_timestamp DESC, changed DESC, source_file DESC, greater DESC) = 1 AS kept
  FROM records),
compared AS (
  SELECT *, kept AND tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY feed, kept, id ORDER BY run_date) AS opens
  FROM picked)
SELECT feed, run_date, count(*) AS received, count(*) FILTER (NOT usable) AS set_aside,
  count(*) FILTER (usable AND NOT kept) AS superseded, count(*) FILTER (opens) AS opened,
  count(*) FILTER (kept AND NOT opens) AS unchanged
FROM compared GROUP BY feed, run_date
