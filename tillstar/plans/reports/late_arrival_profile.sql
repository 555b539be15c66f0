WITH facts AS (
    SELECT *, CAST(make_timestamp(epoch_us(created_date)) AS DATE) AS load_day FROM {{dated_facts}}
)
SELECT
    strftime(load_day, '%Y-%m') AS load_month,
    strftime(full_date, '%Y-%m') AS sale_month,
    count(*) AS sales_count,
    CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue,
    CAST(max(load_day - full_date) AS INT) AS max_lag_days,
    avg(load_day - full_date) AS avg_lag_days
FROM facts
WHERE load_day IS NOT NULL
GROUP BY ALL
