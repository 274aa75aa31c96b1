-- Top-level members of served elements, with how often present and null.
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
),
members AS (SELECT e, unnest(json_keys(e)) AS field FROM elements)
SELECT field, CAST(count(*) AS BIGINT) AS n_elements,
       CAST(sum(CASE WHEN json_type(e -> field) = 'NULL' THEN 1 ELSE 0 END) AS BIGINT) AS n_null
FROM members GROUP BY field
