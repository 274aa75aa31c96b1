-- Added, removed and changed products between the two latest daily runs with listings.
WITH daily AS (
  SELECT DISTINCT run_epoch FROM shop_runs
  WHERE flow = 'daily' AND run_epoch IN (SELECT run_epoch FROM listings)
),
two AS (SELECT run_epoch FROM daily ORDER BY run_epoch DESC LIMIT 2),
obs AS (
  SELECT * FROM (
    SELECT run_epoch, id, name, original_price, availability,
           visible_impression_info.amplitude.primary_category_name AS primary_category_name,
           visible_impression_info.amplitude.category_l1_name AS category_l1_name,
           visible_impression_info.amplitude.category_l2_name AS category_l2_name,
           visible_impression_info.amplitude.category_l3_name AS category_l3_name,
           row_number() OVER (PARTITION BY run_epoch, id ORDER BY page_cursor DESC, page_position DESC) AS rn
    FROM listings WHERE run_epoch IN (SELECT run_epoch FROM two)
  ) WHERE rn = 1
),
a AS (SELECT * FROM obs WHERE run_epoch = (SELECT min(run_epoch) FROM two)),
b AS (SELECT * FROM obs WHERE run_epoch = (SELECT max(run_epoch) FROM two)),
j AS (
  SELECT coalesce(a.id, b.id) AS product_id, a.id IS NULL AS only_b, b.id IS NULL AS only_a,
    list_filter([
      CASE WHEN a.name IS DISTINCT FROM b.name THEN 'name' END,
      CASE WHEN a.original_price IS DISTINCT FROM b.original_price THEN 'original_price' END,
      CASE WHEN a.availability IS DISTINCT FROM b.availability THEN 'availability' END,
      CASE WHEN a.primary_category_name IS DISTINCT FROM b.primary_category_name THEN 'primary_category_name' END,
      CASE WHEN a.category_l1_name IS DISTINCT FROM b.category_l1_name THEN 'category_l1_name' END,
      CASE WHEN a.category_l2_name IS DISTINCT FROM b.category_l2_name THEN 'category_l2_name' END,
      CASE WHEN a.category_l3_name IS DISTINCT FROM b.category_l3_name THEN 'category_l3_name' END
    ], lambda x: x IS NOT NULL) AS diff
  FROM a FULL OUTER JOIN b ON a.id = b.id
)
SELECT product_id,
       CASE WHEN only_b THEN 'added' WHEN only_a THEN 'removed' ELSE 'changed' END AS status,
       CASE WHEN only_a OR only_b THEN CAST([] AS VARCHAR[]) ELSE diff END AS changed_columns
FROM j
WHERE only_a OR only_b OR len(diff) > 0
