-- Per crawl run: pages, rows, repeats, products, conflicting products and late pages.
WITH d AS (SELECT DISTINCT ON (run_epoch, page_cursor, page_position) * FROM listings),
nxt AS (
  SELECT run_epoch, (SELECT min(r2.run_epoch) FROM shop_runs r2 WHERE r2.run_epoch > r.run_epoch) AS next_run
  FROM shop_runs r
),
pages AS (
  SELECT l.run_epoch, l.page_cursor, max(l.landed_at) AS landed_at FROM listings l GROUP BY ALL
),
conf AS (
  SELECT run_epoch, id,
    count(DISTINCT (name, original_price, price, discount, discount_rate, rating_average, review_count,
                    availability, seller_type, quantity_sold, visible_impression_info)) > 1 AS c
  FROM d GROUP BY ALL
)
SELECT r.run_epoch, r.flow, r.status,
  CAST((SELECT count(DISTINCT page_cursor) FROM listings l WHERE l.run_epoch = r.run_epoch) AS BIGINT) AS n_pages,
  CAST((SELECT count(*) FROM d WHERE d.run_epoch = r.run_epoch) AS BIGINT) AS n_rows,
  CAST((SELECT count(*) FROM listings l WHERE l.run_epoch = r.run_epoch)
     - (SELECT count(*) FROM d WHERE d.run_epoch = r.run_epoch) AS BIGINT) AS n_repeats,
  CAST((SELECT count(DISTINCT id) FROM listings l WHERE l.run_epoch = r.run_epoch) AS BIGINT) AS n_products,
  CAST((SELECT count(*) FROM conf WHERE conf.run_epoch = r.run_epoch AND c) AS BIGINT) AS n_conflicting,
  CAST((SELECT count(*) FROM pages p, nxt n WHERE p.run_epoch = r.run_epoch AND n.run_epoch = r.run_epoch
          AND n.next_run IS NOT NULL AND p.landed_at > to_timestamp(n.next_run)) AS BIGINT) AS n_late_pages
FROM shop_runs r
