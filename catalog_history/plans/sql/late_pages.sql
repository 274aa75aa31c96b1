-- Pages that landed after the next crawl run had started.
WITH pages AS (SELECT run_epoch, page_cursor, max(landed_at) AS landed_at FROM listings GROUP BY ALL),
p AS (
  SELECT pages.*, (SELECT min(r.run_epoch) FROM shop_runs r WHERE r.run_epoch > pages.run_epoch) AS next_run_epoch
  FROM pages
)
SELECT run_epoch, page_cursor, landed_at, next_run_epoch,
  CAST((SELECT count(*) FROM shop_runs r WHERE r.run_epoch > p.run_epoch AND to_timestamp(r.run_epoch) < p.landed_at) AS BIGINT) AS runs_overtaken
FROM p WHERE next_run_epoch IS NOT NULL AND landed_at > to_timestamp(next_run_epoch)
