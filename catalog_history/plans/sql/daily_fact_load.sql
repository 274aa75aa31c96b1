-- Stored facts plus the facts of every daily run, all pointed at active versions.
WITH runs AS (SELECT run_epoch FROM shop_runs WHERE flow = 'daily'),
newfacts AS (
  SELECT CAST(id AS VARCHAR) || '_' || CAST(run_epoch AS VARCHAR) AS snapshot_key, id AS product_id,
         CAST(NULL AS BIGINT) AS product_sk, name, price, discount, discount_rate,
         CAST(rating_average AS DECIMAL(38,18)) AS rating_average, review_count,
         quantity_sold.value + 4 AS quantity_sold_value,
         make_timestamp(CAST(floor(run_epoch / 86400) AS BIGINT) * 86400 * 1000000) AS ingestion_date,
         run_epoch
  FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.run_epoch, l.id ORDER BY page_cursor DESC, page_position DESC) AS rn
    FROM listings l
    WHERE l.run_epoch IN (SELECT run_epoch FROM runs)
      AND l.id IN (SELECT product_id FROM product_allowlist WHERE list_name = 'base')
  ) WHERE rn = 1
),
act AS (
  SELECT * FROM (
    SELECT product_id, product_sk,
           row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, product_sk DESC) AS rn
    FROM dim_product_history WHERE is_active
  ) WHERE rn = 1
),
allfacts AS (
  SELECT snapshot_key, product_id, product_sk, name, price, discount, discount_rate, rating_average,
         review_count, quantity_sold_value, ingestion_date FROM fact_sales_history
  UNION ALL
  SELECT snapshot_key, product_id, product_sk, name, price, discount, discount_rate, rating_average,
         review_count, quantity_sold_value, ingestion_date FROM newfacts
  WHERE snapshot_key NOT IN (SELECT snapshot_key FROM fact_sales_history)
)
SELECT f.snapshot_key, f.product_id, coalesce(a.product_sk, f.product_sk) AS product_sk, f.name, f.price,
       f.discount, f.discount_rate, f.rating_average, f.review_count, f.quantity_sold_value, f.ingestion_date
FROM allfacts f LEFT JOIN act a USING (product_id)
