-- Keys of the proposed daily fact load that are null, repeated or already stored.
WITH proposed AS (
  SELECT CAST(d.id AS VARCHAR) || '_' || CAST(d.run_epoch AS VARCHAR) AS snapshot_key
  FROM (SELECT DISTINCT ON (run_epoch, page_cursor, page_position) * FROM listings) d
  JOIN shop_runs r ON r.run_epoch = d.run_epoch AND r.flow = 'daily'
  WHERE d.id IN (SELECT product_id FROM product_allowlist WHERE list_name = 'base')
),
c AS (SELECT snapshot_key, count(*) AS n FROM proposed GROUP BY ALL)
SELECT snapshot_key, 'null' AS kind, CAST(n AS BIGINT) AS n_rows FROM c WHERE snapshot_key IS NULL
UNION ALL SELECT snapshot_key, 'repeated', CAST(n AS BIGINT) FROM c WHERE snapshot_key IS NOT NULL AND n > 1
UNION ALL SELECT snapshot_key, 'stored', CAST(n AS BIGINT) FROM c
  WHERE snapshot_key IN (SELECT snapshot_key FROM fact_sales_history)
