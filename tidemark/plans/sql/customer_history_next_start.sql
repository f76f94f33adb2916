-- Customer history by source change time, each version ending where the next begins.
WITH k AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, last_updated ORDER BY ingestion_timestamp DESC, source_file DESC, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, customer_segment DESC NULLS LAST, last_updated DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL AND last_updated IS NOT NULL) WHERE rn = 1),
t AS (SELECT *, [coalesce(lower(trim(first_name, ' ')), ''), coalesce(lower(trim(last_name, ' ')), ''), coalesce(lower(trim(email, ' ')), ''), coalesce(lower(trim(city, ' ')), ''), coalesce(lower(trim(country, ' ')), ''), coalesce(lower(trim(customer_segment, ' ')), '')] AS tracked FROM k),
m AS (SELECT *, lag(tracked) OVER (PARTITION BY customer_id ORDER BY last_updated) AS prev FROM t),
v AS (SELECT * FROM m WHERE prev IS NULL OR prev <> tracked)
SELECT customer_id, first_name, last_name, email, city, country, customer_segment, last_updated AS valid_from,
  lead(last_updated) OVER (PARTITION BY customer_id ORDER BY last_updated) AS valid_to,
  lead(last_updated) OVER (PARTITION BY customer_id ORDER BY last_updated) IS NULL AS is_current
FROM v
