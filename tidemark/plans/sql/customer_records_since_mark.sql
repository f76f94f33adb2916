-- Latest record per customer among records loaded after the empty mark.
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC, last_updated DESC NULLS LAST, source_file DESC, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, customer_segment DESC NULLS LAST, last_updated DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL AND (ingestion_timestamp > TIMESTAMP '1900-01-01 00:00:00')) WHERE rn = 1)
SELECT customer_id, first_name, last_name, email, city, country, customer_segment, last_updated, ingestion_timestamp, source_file FROM l
