-- The stored dimension after merging the latest crawled snapshot (a null on either side is no change).
WITH r AS (SELECT max(run_epoch) AS r FROM listings),
staged AS (
  SELECT id AS product_id, name, original_price, availability,
         visible_impression_info.amplitude.primary_category_name AS primary_category_name,
         visible_impression_info.amplitude.category_l1_name AS category_l1_name,
         visible_impression_info.amplitude.category_l2_name AS category_l2_name,
         visible_impression_info.amplitude.category_l3_name AS category_l3_name, run_epoch
  FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.id ORDER BY page_cursor DESC, page_position DESC) AS rn
    FROM listings l WHERE l.run_epoch = (SELECT r FROM r)
  ) WHERE rn = 1
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, product_sk DESC) AS rn
    FROM dim_product_history
  ) WHERE rn = 1
),
changed AS (
  SELECT s.*, c.product_sk AS current_sk FROM staged s JOIN cur c USING (product_id)
  WHERE coalesce(s.name <> c.name OR s.original_price <> c.original_price OR s.availability <> c.availability OR s.primary_category_name <> c.primary_category_name OR s.category_l1_name <> c.category_l1_name OR s.category_l2_name <> c.category_l2_name OR s.category_l3_name <> c.category_l3_name, false)
),
new AS (SELECT * FROM staged WHERE product_id NOT IN (SELECT product_id FROM dim_product_history)),
ins AS (SELECT * FROM changed UNION ALL SELECT *, NULL FROM new)
SELECT d.product_sk, d.product_id, d.name, d.original_price, d.availability, d.primary_category_name,
       d.category_l1_name, d.category_l2_name, d.category_l3_name, d.ingestion_dt_unix, d.ingestion_date,
       d.valid_from, CASE WHEN x.current_sk IS NOT NULL THEN (SELECT r FROM r) ELSE d.valid_to END AS valid_to,
       CASE WHEN x.current_sk IS NOT NULL THEN false ELSE d.is_active END AS is_active
FROM dim_product_history d LEFT JOIN changed x ON x.current_sk = d.product_sk
UNION ALL
SELECT CAST(NULL AS BIGINT), product_id, name, original_price, availability, primary_category_name,
       category_l1_name, category_l2_name, category_l3_name, run_epoch,
       make_timestamp(CAST(floor(run_epoch / 86400) AS BIGINT) * 86400 * 1000000), run_epoch, CAST(NULL AS BIGINT), true
FROM ins
