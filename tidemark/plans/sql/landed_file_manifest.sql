-- Landed files with feed, business date, size, line count and content hash.
WITH f AS (
  SELECT source_file, count(*) AS line_count, sum(strlen(line) + 1) AS byte_count,
    md5(string_agg(line || chr(10), '' ORDER BY line_number)) AS content_md5
  FROM landed_lines GROUP BY source_file),
n AS (SELECT *, nullif(regexp_extract(source_file, '^(customers|products|orders|order_items)_source_.{2}_.{2}_.{10}\.csv$', 1), '') AS feed FROM f)
SELECT source_file, feed,
  CASE WHEN feed IS NOT NULL THEN CAST(try_strptime(substr(source_file, length(feed) + 9, 10), '%d_%m_%Y') AS DATE) END AS extract_date,
  line_count, CAST(byte_count AS BIGINT) AS byte_count, content_md5
FROM n
