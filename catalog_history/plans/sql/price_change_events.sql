-- List-price changes between a product's consecutive observed runs.
WITH obs AS (
  SELECT * FROM (
    SELECT run_epoch, id, original_price,
           row_number() OVER (PARTITION BY run_epoch, id ORDER BY page_cursor DESC, page_position DESC) AS rn
    FROM listings
  ) WHERE rn = 1 AND original_price IS NOT NULL
),
p AS (
  SELECT id, run_epoch, original_price,
         lag(run_epoch) OVER (PARTITION BY id ORDER BY run_epoch) AS previous_run_epoch,
         lag(original_price) OVER (PARTITION BY id ORDER BY run_epoch) AS old_price
  FROM obs
)
SELECT id AS product_id, run_epoch, previous_run_epoch, old_price, original_price AS new_price
FROM p WHERE previous_run_epoch IS NOT NULL AND old_price <> original_price
