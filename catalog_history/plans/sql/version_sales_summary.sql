-- Sales per product version valid when each stored snapshot was taken.
WITH f AS (
  SELECT *, CAST(string_split(snapshot_key, '_')[-1] AS BIGINT) AS e FROM fact_sales_history
),
m AS (
  SELECT * FROM (
    SELECT f.*, d.product_sk AS vsk,
           row_number() OVER (PARTITION BY f.snapshot_key ORDER BY d.valid_from DESC, d.product_sk DESC) AS rn
    FROM f JOIN dim_product_history d
      ON d.product_id = f.product_id AND d.valid_from <= f.e AND (d.valid_to IS NULL OR f.e < d.valid_to)
  ) WHERE rn = 1
)
SELECT vsk AS product_sk, product_id, CAST(count(*) AS BIGINT) AS n_facts, min(price) AS min_price,
       max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS avg_price, max(quantity_sold_value) AS max_quantity_sold_value
FROM m GROUP BY vsk, product_id
