-- Distinct dimension load rows of the refresh runs.
SELECT DISTINCT id AS product_id, name, original_price, availability,
       visible_impression_info.amplitude.primary_category_name AS primary_category_name,
       visible_impression_info.amplitude.category_l1_name AS category_l1_name,
       visible_impression_info.amplitude.category_l2_name AS category_l2_name,
       visible_impression_info.amplitude.category_l3_name AS category_l3_name,
       run_epoch AS ingestion_dt_unix,
       make_timestamp(CAST(floor(run_epoch / 86400) AS BIGINT) * 86400 * 1000000) AS ingestion_date,
       run_epoch AS valid_from, CAST(NULL AS BIGINT) AS valid_to, true AS is_active
FROM listings WHERE run_epoch IN (SELECT run_epoch FROM shop_runs WHERE flow = 'scd2_refresh')
