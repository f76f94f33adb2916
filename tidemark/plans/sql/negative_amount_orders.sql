-- Order records quarantined for a negative amount.
SELECT order_id, customer_id, order_date, order_status, total_amount, ingestion_timestamp, source_file
FROM order_feed WHERE total_amount < 0
