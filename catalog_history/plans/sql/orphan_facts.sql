-- Stored facts whose product or surrogate key does not resolve, with the first reason.
SELECT f.snapshot_key, f.product_id, f.product_sk,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM dim_product_history d WHERE d.product_id = f.product_id) THEN 'unknown_product'
    WHEN f.product_sk IS NULL THEN 'null_key'
    WHEN NOT EXISTS (SELECT 1 FROM dim_product_history d WHERE d.product_sk = f.product_sk) THEN 'dangling_key'
    WHEN EXISTS (SELECT 1 FROM dim_product_history d WHERE d.product_sk = f.product_sk AND d.product_id <> f.product_id) THEN 'wrong_product'
  END AS reason
FROM fact_sales_history f
WHERE NOT EXISTS (SELECT 1 FROM dim_product_history d WHERE d.product_id = f.product_id)
   OR f.product_sk IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_product_history d WHERE d.product_sk = f.product_sk)
   OR EXISTS (SELECT 1 FROM dim_product_history d WHERE d.product_sk = f.product_sk AND d.product_id <> f.product_id)
