-- Gross amount and discounted line total of every line record.
SELECT order_item_id, ingestion_timestamp,
  CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(18,2)) AS gross_amount,
  CASE WHEN quantity IS NULL OR unit_price IS NULL OR discount_percent IS NULL THEN CAST(0 AS DECIMAL(10,2)) ELSE CAST(round(CAST(quantity AS DECIMAL(20,0)) * unit_price * (100 - discount_percent) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(10,2)) END AS line_total
FROM order_item_feed
