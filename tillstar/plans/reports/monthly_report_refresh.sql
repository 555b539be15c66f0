SELECT
    year, month, month_name, count(*) AS sales_count,
    CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue, count(staging_id) AS new_sales
FROM (FROM fact_sales UNION ALL BY NAME FROM {{new_facts}}) JOIN {{calendar_days}} USING (date_key)
GROUP BY ALL
