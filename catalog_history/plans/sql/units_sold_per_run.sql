-- Units sold since the previous observed run.
WITH obs AS (
  SELECT * FROM (
    SELECT run_epoch, id, coalesce(quantity_sold.value, 0) AS q,
           row_number() OVER (PARTITION BY run_epoch, id ORDER BY page_cursor DESC, page_position DESC) AS rn
    FROM listings
  ) WHERE rn = 1
),
p AS (
  SELECT id, run_epoch, q,
         lag(run_epoch) OVER (PARTITION BY id ORDER BY run_epoch) AS previous_run_epoch,
         lag(q) OVER (PARTITION BY id ORDER BY run_epoch) AS pq
  FROM obs
)
SELECT id AS product_id, run_epoch, previous_run_epoch, CAST(q - pq AS BIGINT) AS units
FROM p WHERE previous_run_epoch IS NOT NULL
