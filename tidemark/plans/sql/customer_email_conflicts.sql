-- E-mail addresses held by several customers.
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp DESC, last_updated DESC NULLS LAST, source_file DESC, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, customer_segment DESC NULLS LAST, last_updated DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1),
e AS (SELECT customer_id, lower(trim(email, ' ')) AS email_key FROM l)
SELECT email_key, count(*) AS customers, list(customer_id ORDER BY customer_id) AS customer_ids
FROM e WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key HAVING count(*) >= 2
