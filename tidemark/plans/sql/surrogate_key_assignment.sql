-- Dense customer keys in order of first load, then id.
WITH f AS (SELECT customer_id, min(ingestion_timestamp) AS first_loaded FROM customer_feed WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, first_loaded, row_number() OVER (ORDER BY first_loaded, customer_id) AS customer_key FROM f
