-- Products served more than once in a run whose copies (after exact repeats) differ.
WITH d AS (
  SELECT DISTINCT ON (run_epoch, page_cursor, page_position) * FROM listings
),
g AS (
  SELECT run_epoch, id, count(*) AS n,
    count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS v_name,
    count(DISTINCT original_price) + max(CASE WHEN original_price IS NULL THEN 1 ELSE 0 END) AS v_original_price,
    count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS v_price,
    count(DISTINCT discount) + max(CASE WHEN discount IS NULL THEN 1 ELSE 0 END) AS v_discount,
    count(DISTINCT discount_rate) + max(CASE WHEN discount_rate IS NULL THEN 1 ELSE 0 END) AS v_discount_rate,
    count(DISTINCT rating_average) + max(CASE WHEN rating_average IS NULL THEN 1 ELSE 0 END) AS v_rating_average,
    count(DISTINCT review_count) + max(CASE WHEN review_count IS NULL THEN 1 ELSE 0 END) AS v_review_count,
    count(DISTINCT availability) + max(CASE WHEN availability IS NULL THEN 1 ELSE 0 END) AS v_availability,
    count(DISTINCT seller_type) + max(CASE WHEN seller_type IS NULL THEN 1 ELSE 0 END) AS v_seller_type,
    count(DISTINCT quantity_sold) + max(CASE WHEN quantity_sold IS NULL THEN 1 ELSE 0 END) AS v_quantity_sold,
    count(DISTINCT visible_impression_info) + max(CASE WHEN visible_impression_info IS NULL THEN 1 ELSE 0 END) AS v_visible_impression_info,
    count(DISTINCT visible_impression_info.amplitude.primary_category_name) + max(CASE WHEN visible_impression_info.amplitude.primary_category_name IS NULL THEN 1 ELSE 0 END) AS v_c0,
    count(DISTINCT visible_impression_info.amplitude.category_l1_name) + max(CASE WHEN visible_impression_info.amplitude.category_l1_name IS NULL THEN 1 ELSE 0 END) AS v_c1,
    count(DISTINCT visible_impression_info.amplitude.category_l2_name) + max(CASE WHEN visible_impression_info.amplitude.category_l2_name IS NULL THEN 1 ELSE 0 END) AS v_c2,
    count(DISTINCT visible_impression_info.amplitude.category_l3_name) + max(CASE WHEN visible_impression_info.amplitude.category_l3_name IS NULL THEN 1 ELSE 0 END) AS v_c3
  FROM d GROUP BY run_epoch, id
),
l AS (
  SELECT run_epoch, id, CAST(n AS BIGINT) AS n_copies,
    list_filter([
      CASE WHEN v_name > 1 THEN 'name' END,
      CASE WHEN v_original_price > 1 THEN 'original_price' END,
      CASE WHEN v_price > 1 THEN 'price' END,
      CASE WHEN v_discount > 1 THEN 'discount' END,
      CASE WHEN v_discount_rate > 1 THEN 'discount_rate' END,
      CASE WHEN v_rating_average > 1 THEN 'rating_average' END,
      CASE WHEN v_review_count > 1 THEN 'review_count' END,
      CASE WHEN v_availability > 1 THEN 'availability' END,
      CASE WHEN v_seller_type > 1 THEN 'seller_type' END,
      CASE WHEN v_quantity_sold > 1 THEN 'quantity_sold' END,
      CASE WHEN v_visible_impression_info > 1 THEN 'visible_impression_info' END
    ], lambda x: x IS NOT NULL) AS differing_columns,
    (v_name > 1 OR v_original_price > 1 OR v_availability > 1 OR v_c0 > 1 OR v_c1 > 1 OR v_c2 > 1 OR v_c3 > 1) AS tracked_conflict
  FROM g
)
SELECT run_epoch, id AS product_id, n_copies, differing_columns, tracked_conflict
FROM l WHERE len(differing_columns) > 0
