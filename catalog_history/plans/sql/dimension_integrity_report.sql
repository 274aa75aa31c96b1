-- Products whose stored versions break the type-2 rules, one row per issue.
WITH o AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, product_sk) AS next_from
  FROM dim_product_history
),
g AS (
  SELECT product_id, count(*) AS n,
    sum(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END) AS n_open,
    sum(CASE WHEN is_active THEN 1 ELSE 0 END) AS n_active,
    bool_or(is_active <> (valid_to IS NULL)) AS mismatch,
    bool_or(next_from IS NOT NULL AND valid_to IS DISTINCT FROM next_from) AS gap,
    bool_or(next_from IS NULL AND valid_to IS NOT NULL) AS last_closed
  FROM o GROUP BY product_id
)
SELECT product_id, issue, CAST(n AS BIGINT) AS n_versions FROM (
  SELECT product_id, n, 'multiple_open' AS issue FROM g WHERE n_open > 1
  UNION ALL SELECT product_id, n, 'no_open' FROM g WHERE n_open = 0
  UNION ALL SELECT product_id, n, 'flag_mismatch' FROM g WHERE mismatch
  UNION ALL SELECT product_id, n, 'broken_chain' FROM g WHERE gap OR (last_closed AND n_open > 0)
  UNION ALL SELECT product_id, n, 'multiple_active' FROM g WHERE n_active > 1
)
