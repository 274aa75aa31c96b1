-- Every stored fact pointed at its product's active version.
WITH act AS (
  SELECT * FROM (
    SELECT product_id, product_sk,
           row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, product_sk DESC) AS rn
    FROM dim_product_history WHERE is_active
  ) WHERE rn = 1
)
SELECT f.snapshot_key, f.product_id, coalesce(a.product_sk, f.product_sk) AS product_sk, f.name, f.price,
       f.discount, f.discount_rate, f.rating_average, f.review_count, f.quantity_sold_value, f.ingestion_date
FROM fact_sales_history f LEFT JOIN act a USING (product_id)
