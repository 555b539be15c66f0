SELECT
    CAST(date_trunc('week', full_date) AS DATE) AS week_start,
    CAST(isoyear(full_date) AS INT) AS week_year,
    week,
    count(*) AS sales_count,
    CAST(sum(total_amount) FILTER (NOT is_weekend) AS DECIMAL(28, 2)) AS weekday_revenue,
    CAST(sum(total_amount) FILTER (is_weekend) AS DECIMAL(28, 2)) AS weekend_revenue
FROM {{dated_facts}}
GROUP BY ALL
