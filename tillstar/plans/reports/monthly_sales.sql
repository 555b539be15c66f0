SELECT year, month, month_name, count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
FROM {{dated_facts}}
GROUP BY ALL
ORDER BY year, month
