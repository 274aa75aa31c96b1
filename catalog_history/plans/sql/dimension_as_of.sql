-- The dimension version of each product valid at each earlier crawl run.
WITH t AS (
  SELECT run_epoch AS as_of FROM shop_runs
  WHERE run_epoch <= (SELECT max(valid_from) FROM dim_product_history)
),
m AS (
  SELECT t.as_of, d.*,
         row_number() OVER (PARTITION BY t.as_of, d.product_id ORDER BY d.valid_from DESC, d.product_sk DESC) AS rn
  FROM t JOIN dim_product_history d
    ON d.valid_from <= t.as_of AND (d.valid_to IS NULL OR t.as_of < d.valid_to)
)
SELECT as_of, product_id, product_sk, name, original_price, availability, primary_category_name,
       category_l1_name, category_l2_name, category_l3_name
FROM m WHERE rn = 1
