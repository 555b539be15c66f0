SELECT
    year, quarter,
    CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'country' END AS grain,
    country, state, city,
    count(*) AS sales_count,
    count(DISTINCT customer_id) AS customer_count,
    CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
FROM {{dated_facts}} JOIN dim_customers USING (customer_id)
GROUP BY year, quarter, country, ROLLUP (state, city)
