-- Staged products of the latest refresh whose current stored version differs (nulls never differ).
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
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, product_sk DESC) AS rn
    FROM dim_product_history
  ) WHERE rn = 1
),
cmp AS (
  SELECT s.*, c.product_sk AS current_sk, c.valid_from AS current_from,
    list_filter([
      CASE WHEN s.name <> c.name THEN 'name' END,
      CASE WHEN s.original_price <> c.original_price THEN 'original_price' END,
      CASE WHEN s.availability <> c.availability THEN 'availability' END,
      CASE WHEN s.primary_category_name <> c.primary_category_name THEN 'primary_category_name' END,
      CASE WHEN s.category_l1_name <> c.category_l1_name THEN 'category_l1_name' END,
      CASE WHEN s.category_l2_name <> c.category_l2_name THEN 'category_l2_name' END,
      CASE WHEN s.category_l3_name <> c.category_l3_name THEN 'category_l3_name' END
    ], lambda x: x IS NOT NULL) AS changed_columns
  FROM staged s JOIN cur c USING (product_id)
)
SELECT product_id, current_sk, changed_columns FROM cmp WHERE len(changed_columns) > 0
