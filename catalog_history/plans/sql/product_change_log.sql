-- Tracked attributes each stored version changed from the product's previous version.
WITH o AS (
  SELECT *,
    lag(product_sk) OVER w AS previous_sk,
    lag(name) OVER w AS p_name, lag(original_price) OVER w AS p_original_price,
    lag(availability) OVER w AS p_availability, lag(primary_category_name) OVER w AS p_pc,
    lag(category_l1_name) OVER w AS p_c1, lag(category_l2_name) OVER w AS p_c2, lag(category_l3_name) OVER w AS p_c3,
    row_number() OVER w AS pos
  FROM dim_product_history
  WINDOW w AS (PARTITION BY product_id ORDER BY valid_from, product_sk)
)
SELECT product_sk, product_id, valid_from, previous_sk,
  CASE WHEN pos = 1 THEN CAST([] AS VARCHAR[]) ELSE list_filter([
    CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
    CASE WHEN original_price IS DISTINCT FROM p_original_price THEN 'original_price' END,
    CASE WHEN availability IS DISTINCT FROM p_availability THEN 'availability' END,
    CASE WHEN primary_category_name IS DISTINCT FROM p_pc THEN 'primary_category_name' END,
    CASE WHEN category_l1_name IS DISTINCT FROM p_c1 THEN 'category_l1_name' END,
    CASE WHEN category_l2_name IS DISTINCT FROM p_c2 THEN 'category_l2_name' END,
    CASE WHEN category_l3_name IS DISTINCT FROM p_c3 THEN 'category_l3_name' END
  ], lambda x: x IS NOT NULL) END AS changed_columns
FROM o
