-- Primary category per refresh run and product, after the corrections in force.
WITH obs AS (
  SELECT * FROM (
    SELECT l.run_epoch, l.id, l.visible_impression_info.amplitude.primary_category_name AS served,
           row_number() OVER (PARTITION BY l.run_epoch, l.id ORDER BY page_cursor DESC, page_position DESC) AS rn
    FROM listings l JOIN shop_runs r ON r.run_epoch = l.run_epoch AND r.flow = 'scd2_refresh'
  ) WHERE rn = 1
),
fix AS (
  SELECT * FROM (
    SELECT o.run_epoch, o.id, f.primary_category_name AS v,
           row_number() OVER (PARTITION BY o.run_epoch, o.id
                              ORDER BY f.effective_epoch DESC, f.entered_at DESC, f.primary_category_name DESC) AS rn
    FROM obs o JOIN category_fixes f
      ON f.product_id = o.id AND f.effective_epoch <= o.run_epoch AND f.primary_category_name IS NOT NULL
  ) WHERE rn = 1
)
SELECT o.run_epoch, o.id AS product_id,
       CASE WHEN x.v IS NOT NULL THEN regexp_replace(x.v, '^\s+|\s+$', '', 'g') ELSE o.served END AS primary_category_name,
       x.v IS NOT NULL AS corrected
FROM obs o LEFT JOIN fix x ON x.run_epoch = o.run_epoch AND x.id = o.id
