-- The staging table after the refresh runs: the staged rows of the latest one, keys 1..n.
WITH staged AS (
  SELECT o.id AS product_id, o.name, o.original_price, o.availability,
         CASE WHEN x.v IS NOT NULL THEN regexp_replace(x.v, '^\s+|\s+$', '', 'g') ELSE o.pc END AS primary_category_name,
         o.c1 AS category_l1_name, o.c2 AS category_l2_name, o.c3 AS category_l3_name, o.run_epoch
  FROM (
    SELECT * FROM (
      SELECT l.run_epoch, l.id, l.name, l.original_price, l.availability,
             l.visible_impression_info.amplitude.primary_category_name AS pc,
             l.visible_impression_info.amplitude.category_l1_name AS c1,
             l.visible_impression_info.amplitude.category_l2_name AS c2,
             l.visible_impression_info.amplitude.category_l3_name AS c3,
             row_number() OVER (PARTITION BY l.id ORDER BY page_cursor DESC, page_position DESC) AS rn
      FROM listings l
      WHERE l.run_epoch = (SELECT max(run_epoch) FROM shop_runs WHERE flow = 'scd2_refresh')
        AND l.id IN (SELECT product_id FROM product_allowlist WHERE list_name = 'staging')
    ) WHERE rn = 1
  ) o
  LEFT JOIN (
    SELECT * FROM (
      SELECT f.product_id, f.primary_category_name AS v,
             row_number() OVER (PARTITION BY f.product_id ORDER BY f.effective_epoch DESC, f.entered_at DESC, f.primary_category_name DESC) AS rn
      FROM category_fixes f
      WHERE f.primary_category_name IS NOT NULL
        AND f.effective_epoch <= (SELECT max(run_epoch) FROM shop_runs WHERE flow = 'scd2_refresh')
    ) WHERE rn = 1
  ) x ON x.product_id = o.id
)
SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_sk, product_id, name, original_price,
       availability, primary_category_name, category_l1_name, category_l2_name, category_l3_name,
       run_epoch AS ingestion_dt_unix,
       make_timestamp(CAST(floor(run_epoch / 86400) AS BIGINT) * 86400 * 1000000) AS ingestion_date,
       run_epoch AS valid_from, CAST(NULL AS BIGINT) AS valid_to, true AS is_active
FROM staged
