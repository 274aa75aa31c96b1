-- Distinct and available products per run and (level 1, level 2) category.
WITH obs AS (
  SELECT * FROM (
    SELECT run_epoch, id, availability,
           visible_impression_info.amplitude.category_l1_name AS category_l1_name,
           visible_impression_info.amplitude.category_l2_name AS category_l2_name,
           row_number() OVER (PARTITION BY run_epoch, id ORDER BY page_cursor DESC, page_position DESC) AS rn
    FROM listings
  ) WHERE rn = 1
)
SELECT run_epoch, category_l1_name, category_l2_name,
       CAST(count(*) AS BIGINT) AS n_products,
       CAST(sum(CASE WHEN availability = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_available
FROM obs GROUP BY ALL
