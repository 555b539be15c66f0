WITH pending AS (
    SELECT *, date_trunc('hour', make_timestamp(coalesce(epoch_us(created_at), 0))) AS run_hour
    FROM staging_sales
    WHERE NOT processed
), known AS (
    SELECT email, min(since) AS since
    FROM (
        SELECT email, TIMESTAMP '-infinity' AS since FROM dim_customers
        UNION ALL SELECT customer_email, run_hour FROM pending WHERE customer_name IS NOT NULL
    )
    GROUP BY email
), loads AS (
    SELECT greatest(run_hour, since) AS run_hour, count(*) AS loaded
    FROM pending JOIN known ON email = customer_email JOIN {{parsed_dates}} USING (sale_date)
    WHERE product_name IS NOT NULL
    GROUP BY 1
)
SELECT
    run_hour, arrived, coalesce(loaded, 0) AS records_processed,
    CAST(sum(arrived - coalesce(loaded, 0)) OVER (ORDER BY run_hour) AS BIGINT) AS errors_count
FROM (SELECT run_hour, count(*) AS arrived FROM pending GROUP BY 1) LEFT JOIN loads USING (run_hour)
