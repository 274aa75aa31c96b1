-- Typed, flat product rows of every valid landed page.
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
), elements AS (
  SELECT page_key, run_epoch, page_cursor, CAST(pos AS INTEGER) AS page_position,
         json_extract(CAST(body AS JSON), '$.data[' || pos || ']') AS e
  FROM (
    SELECT *, unnest(range(CAST(json_array_length(json_extract(CAST(body AS JSON), '$.data')) AS BIGINT))) AS pos
    FROM checked WHERE reason IS NULL
  )
)
SELECT page_key, run_epoch, page_cursor, page_position,
  CAST(json_extract(e, '$.id') AS BIGINT) AS product_id,
  json_extract_string(e, '$.name') AS name,
  CAST(CAST(json_extract(e, '$.original_price') AS DOUBLE) AS INTEGER) AS original_price,
  CAST(CAST(json_extract(e, '$.price') AS DOUBLE) AS INTEGER) AS price,
  CAST(CAST(json_extract(e, '$.discount') AS DOUBLE) AS INTEGER) AS discount,
  CAST(CAST(json_extract(e, '$.discount_rate') AS DOUBLE) AS INTEGER) AS discount_rate,
  CAST(json_extract(e, '$.rating_average') AS DOUBLE) AS rating_average,
  CAST(CAST(json_extract(e, '$.review_count') AS DOUBLE) AS INTEGER) AS review_count,
  CAST(CAST(json_extract(e, '$.availability') AS DOUBLE) AS INTEGER) AS availability,
  CAST(CAST(json_extract(e, '$.quantity_sold.value') AS DOUBLE) AS INTEGER) + 4 AS quantity_sold_value,
  json_extract_string(e, '$.visible_impression_info.amplitude.primary_category_name') AS primary_category_name,
  json_extract_string(e, '$.visible_impression_info.amplitude.category_l1_name') AS category_l1_name,
  json_extract_string(e, '$.visible_impression_info.amplitude.category_l2_name') AS category_l2_name,
  json_extract_string(e, '$.visible_impression_info.amplitude.category_l3_name') AS category_l3_name,
  json_extract_string(e, '$.visible_impression_info.amplitude.seller_type') AS seller_type,
  CAST(json_extract(e, '$.visible_impression_info.amplitude.is_imported') AS BOOLEAN) AS is_imported
FROM elements
