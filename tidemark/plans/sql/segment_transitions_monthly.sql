-- Customers moving between segments per month.
WITH k AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, last_updated ORDER BY ingestion_timestamp DESC, source_file DESC, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, customer_segment DESC NULLS LAST, last_updated DESC NULLS LAST, ingestion_timestamp DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL AND last_updated IS NOT NULL AND customer_segment IS NOT NULL) WHERE rn = 1),
s AS (SELECT customer_id, last_updated, upper(trim(customer_segment, ' ')) AS seg,
        lag(upper(trim(customer_segment, ' '))) OVER (PARTITION BY customer_id ORDER BY last_updated) AS prev FROM k)
SELECT CAST(date_trunc('month', last_updated) AS DATE) AS month, prev AS from_segment, seg AS to_segment,
  count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM s WHERE prev IS NOT NULL AND prev <> seg GROUP BY 1, 2, 3
