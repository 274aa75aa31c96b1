-- Stored and current surrogate key of every stored fact.
WITH act AS (
  SELECT * FROM (
    SELECT product_id, product_sk,
           row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, product_sk DESC) AS rn
    FROM dim_product_history WHERE is_active
  ) WHERE rn = 1
)
SELECT f.snapshot_key, f.product_id, f.product_sk AS stored_sk, a.product_sk AS current_sk
FROM fact_sales_history f LEFT JOIN act a USING (product_id)
