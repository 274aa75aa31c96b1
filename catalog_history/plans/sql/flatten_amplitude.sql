-- The six amplitude fields as top-level columns.
SELECT run_epoch, page_cursor, page_position, id,
       visible_impression_info.amplitude.primary_category_name AS primary_category_name,
       visible_impression_info.amplitude.category_l1_name AS category_l1_name,
       visible_impression_info.amplitude.category_l2_name AS category_l2_name,
       visible_impression_info.amplitude.category_l3_name AS category_l3_name,
       visible_impression_info.amplitude.seller_type AS seller_type,
       visible_impression_info.amplitude.is_imported AS is_imported
FROM listings
