-- Each stored fact with the dimension version valid at its snapshot epoch.
WITH f AS (
  SELECT snapshot_key, product_id, product_sk AS current_sk,
         CAST(string_split(snapshot_key, '_')[-1] AS BIGINT) AS run_epoch
  FROM fact_sales_history
),
m AS (
  SELECT f.snapshot_key, d.product_sk,
         row_number() OVER (PARTITION BY f.snapshot_key ORDER BY d.valid_from DESC, d.product_sk DESC) AS rn
  FROM f JOIN dim_product_history d
    ON d.product_id = f.product_id AND d.valid_from <= f.run_epoch AND (d.valid_to IS NULL OR f.run_epoch < d.valid_to)
)
SELECT f.snapshot_key, f.product_id, f.run_epoch, m.product_sk AS version_sk, f.current_sk
FROM f LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (snapshot_key)
