-- Orders naming a customer that was never received.
SELECT order_id, customer_id, count(*) AS records, min(ingestion_timestamp) AS first_ingested
FROM order_feed o
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.customer_id = o.customer_id)
GROUP BY order_id, customer_id
