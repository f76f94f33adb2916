-- One current row per customer after upserting every load in order.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, ingestion_timestamp ORDER BY last_updated DESC NULLS LAST, source_file DESC, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, customer_segment DESC NULLS LAST, last_updated DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1),
c AS (
  SELECT *, (first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w OR city IS DISTINCT FROM lag(city) OVER w OR country IS DISTINCT FROM lag(country) OVER w OR customer_segment IS DISTINCT FROM lag(customer_segment) OVER w OR last_updated IS DISTINCT FROM lag(last_updated) OVER w) AND lag(ingestion_timestamp) OVER w IS NOT NULL AS changed
  FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)),
a AS (
  SELECT *, min(ingestion_timestamp) OVER (PARTITION BY customer_id) AS created_timestamp,
    max(CASE WHEN changed THEN ingestion_timestamp END) OVER (PARTITION BY customer_id) AS updated_timestamp,
    max(ingestion_timestamp) OVER (PARTITION BY customer_id) AS last_load
  FROM c)
SELECT customer_id, first_name, last_name, email, city, country, customer_segment, last_updated, created_timestamp, updated_timestamp FROM a WHERE ingestion_timestamp = last_load
