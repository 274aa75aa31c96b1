-- Fact projection of every run's listings, without exact repeats, all copies kept.
SELECT run_epoch, CAST(id AS VARCHAR) || '_' || CAST(run_epoch AS VARCHAR) AS snapshot_key, id AS product_id,
       name, price, discount, discount_rate, CAST(rating_average AS DECIMAL(38,18)) AS rating_average,
       review_count, quantity_sold.value + 4 AS quantity_sold_value,
       make_timestamp(CAST(floor(run_epoch / 86400) AS BIGINT) * 86400 * 1000000) AS ingestion_date
FROM (SELECT DISTINCT ON (run_epoch, page_cursor, page_position) * FROM listings)
