-- Validity rebuilt so each product has one gap-free chain with one active version.
SELECT product_sk, product_id, name, original_price, availability, primary_category_name,
       category_l1_name, category_l2_name, category_l3_name, ingestion_dt_unix, ingestion_date, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, product_sk) AS valid_to,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, product_sk) IS NULL AS is_active
FROM dim_product_history
