-- Products seen before the latest daily run with listings but absent from it.
WITH daily AS (
  SELECT DISTINCT r.run_epoch FROM shop_runs r
  WHERE r.flow = 'daily' AND r.run_epoch IN (SELECT run_epoch FROM listings)
),
lastrun AS (SELECT max(run_epoch) AS l FROM daily),
seen AS (SELECT DISTINCT id, run_epoch FROM listings),
per_product AS (
  SELECT id,
         max(CASE WHEN run_epoch < (SELECT l FROM lastrun) THEN run_epoch END) AS last_seen_run,
         sum(CASE WHEN run_epoch = (SELECT l FROM lastrun) THEN 1 ELSE 0 END) AS in_latest
  FROM seen GROUP BY id
)
SELECT p.id AS product_id, p.last_seen_run,
       CAST((SELECT count(*) FROM daily d
             WHERE d.run_epoch > p.last_seen_run AND d.run_epoch <= (SELECT l FROM lastrun)) AS BIGINT) AS runs_missing
FROM per_product p
WHERE p.last_seen_run IS NOT NULL AND p.in_latest = 0
