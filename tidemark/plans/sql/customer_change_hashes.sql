-- Change-detection hash of every customer record.
SELECT customer_id, ingestion_timestamp, source_file, last_updated,
  md5(coalesce(CAST(customer_id AS VARCHAR), '') || '|' || coalesce(lower(trim(first_name, ' ')), '') || '|' || coalesce(lower(trim(last_name, ' ')), '')
      || '|' || coalesce(lower(trim(email, ' ')), '') || '|' || coalesce(lower(trim(city, ' ')), '') || '|' || coalesce(lower(trim(country, ' ')), '')
      || '|' || coalesce(lower(trim(customer_segment, ' ')), '')) AS change_hash
FROM customer_feed
