-- One kept copy per (run, product) and whether its copies conflict.
WITH d AS (SELECT DISTINCT ON (run_epoch, page_cursor, page_position) * FROM listings),
g AS (
  SELECT run_epoch, id,
    arg_max(page_cursor, (page_cursor, page_position)) AS page_cursor,
    arg_max(page_position, (page_cursor, page_position)) AS page_position,
    CAST(count(*) AS BIGINT) AS n_copies,
    count(DISTINCT (name, original_price, price, discount, discount_rate, rating_average, review_count,
                    availability, seller_type, quantity_sold, visible_impression_info)) AS n_variants
  FROM d GROUP BY run_epoch, id
)
SELECT run_epoch, id, page_cursor, page_position, n_copies, n_variants > 1 AS conflicting FROM g
