-- Every crawled product's latest observation, first run and number of runs seen.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_epoch DESC, page_cursor DESC, page_position DESC) AS rn
  FROM listings
),
stats AS (SELECT id, min(run_epoch) AS first_run_epoch, CAST(count(DISTINCT run_epoch) AS BIGINT) AS n_runs FROM listings GROUP BY id)
SELECT r.id AS product_id, r.run_epoch AS last_run_epoch, r.name, r.original_price, r.price, r.availability,
       s.first_run_epoch, s.n_runs
FROM ranked r JOIN stats s USING (id) WHERE r.rn = 1
