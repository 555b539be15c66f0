-- Revenue per non-null category and calendar day on which it has an amount.
SELECT category, full_date, sum(total_amount) AS revenue
FROM {{dated_facts}} JOIN dim_products USING (product_id)
WHERE total_amount IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
