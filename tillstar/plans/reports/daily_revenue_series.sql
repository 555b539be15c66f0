WITH days AS (
    SELECT full_date, count(sale_id) AS sales_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS revenue
    FROM {{calendar_days}} LEFT JOIN fact_sales USING (date_key)
    GROUP BY full_date
)
SELECT
    *,
    CAST(sum(revenue) OVER last_week AS DOUBLE) / count(*) OVER last_week AS avg_revenue_7d,
    sum(revenue) OVER (PARTITION BY year(full_date) ORDER BY full_date) AS revenue_ytd
FROM days
WINDOW last_week AS (ORDER BY full_date ROWS 6 PRECEDING)
