-- For every allow-listed product, how many runs of its list's flow crawled it.
WITH entries AS (SELECT DISTINCT list_name, product_id FROM product_allowlist),
seen AS (
  SELECT DISTINCT l.id, l.run_epoch, r.flow FROM listings l JOIN shop_runs r USING (run_epoch)
)
SELECT e.list_name, e.product_id,
  CAST((SELECT count(DISTINCT s.run_epoch) FROM seen s
        WHERE s.id = e.product_id
          AND s.flow = CASE e.list_name WHEN 'base' THEN 'daily' WHEN 'staging' THEN 'scd2_refresh' END) AS BIGINT) AS n_runs_seen
FROM entries e
