-- Each run's distinct listing slots numbered by page cursor, then position.
WITH d AS (SELECT DISTINCT ON (run_epoch, page_cursor, page_position) run_epoch, page_cursor, page_position, id FROM listings)
SELECT run_epoch, page_cursor, page_position, id,
       CAST(row_number() OVER (PARTITION BY run_epoch ORDER BY page_cursor, page_position) AS BIGINT) AS row_number
FROM d
