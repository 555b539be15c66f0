SELECT
    CAST(make_timestamp(epoch_us(start_time)) AS DATE) AS run_day,
    status,
    count(*) AS run_count,
    CAST(sum(records_processed) AS BIGINT) AS records_processed,
    max(errors_count) AS max_errors,
    avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS avg_seconds
FROM etl_jobs
GROUP BY ALL
