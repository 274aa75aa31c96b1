-- Batch stamp, ingestion day and open validity per crawl run.
SELECT run_epoch, run_epoch AS ingestion_dt_unix,
       make_timestamp(CAST(floor(run_epoch / 86400) AS BIGINT) * 86400 * 1000000) AS ingestion_date,
       run_epoch AS valid_from, CAST(NULL AS BIGINT) AS valid_to, true AS is_active
FROM shop_runs
