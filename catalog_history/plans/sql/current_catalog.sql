-- Each product's current active version with its latest stored fact.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, product_sk DESC) AS rn
    FROM dim_product_history WHERE is_active
  ) WHERE rn = 1
),
lastfact AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC, snapshot_key DESC) AS rn
    FROM fact_sales_history
  ) WHERE rn = 1
)
SELECT c.product_id, c.product_sk, c.name, c.original_price, c.availability, c.primary_category_name,
       f.price, f.discount_rate, f.rating_average, f.quantity_sold_value, f.ingestion_date AS last_fact_date
FROM cur c LEFT JOIN lastfact f ON f.product_id = c.product_id
