-- Order dates that received records after a later date was loaded.
WITH loads AS (SELECT ingestion_timestamp, max(order_date) AS m FROM order_feed WHERE order_date IS NOT NULL GROUP BY 1),
marks AS (SELECT ingestion_timestamp, max(m) OVER (ORDER BY ingestion_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before FROM loads)
SELECT o.ingestion_timestamp, o.order_date, count(*) AS late_records, max(mark_before) AS mark_before
FROM order_feed o JOIN marks USING (ingestion_timestamp)
WHERE o.order_date IS NOT NULL AND o.order_date < mark_before GROUP BY 1, 2
