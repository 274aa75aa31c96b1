-- A verdict per distinct landed page: valid, the first failing check, products held, landings.
WITH pages AS (
  SELECT page_key, first(run_epoch) AS run_epoch, first(page_cursor) AS page_cursor,
         first(http_status) AS http_status, first(body) AS body, count(*) AS times_landed
  FROM listing_pages GROUP BY page_key
),
checked AS (
  SELECT *,
    CASE
      WHEN http_status <> 200 THEN 'http_status'
      WHEN NOT json_valid(body) OR json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'malformed'
      WHEN json_extract(CAST(body AS JSON), '$.data') IS NULL
        OR json_type(json_extract(CAST(body AS JSON), '$.data')) = 'NULL' THEN 'no_data'
      WHEN json_type(json_extract(CAST(body AS JSON), '$.data')) <> 'ARRAY' THEN 'bad_data'
    END AS reason
  FROM pages
)
SELECT page_key, run_epoch, http_status, reason IS NULL AS is_valid, reason,
       CASE WHEN reason IS NULL THEN CAST(json_array_length(json_extract(CAST(body AS JSON), '$.data')) AS INTEGER) END AS n_products,
       CAST(times_landed AS INTEGER) AS times_landed
FROM checked
