-- First dimension from the earliest daily run: one open version per base-listed product.
WITH r AS (
  SELECT min(run_epoch) AS r FROM shop_runs WHERE flow = 'daily' AND run_epoch IN (SELECT run_epoch FROM listings)
),
obs AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.id ORDER BY page_cursor DESC, page_position DESC) AS rn
    FROM listings l
    WHERE l.run_epoch = (SELECT r FROM r) AND l.id IN (SELECT product_id FROM product_allowlist WHERE list_name = 'base')
  ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS product_sk, id AS product_id, name, original_price, availability,
       visible_impression_info.amplitude.primary_category_name AS primary_category_name,
       visible_impression_info.amplitude.category_l1_name AS category_l1_name,
       visible_impression_info.amplitude.category_l2_name AS category_l2_name,
       visible_impression_info.amplitude.category_l3_name AS category_l3_name,
       run_epoch AS ingestion_dt_unix,
       make_timestamp(CAST(floor(run_epoch / 86400) AS BIGINT) * 86400 * 1000000) AS ingestion_date,
       run_epoch AS valid_from, CAST(NULL AS BIGINT) AS valid_to, true AS is_active
FROM obs
