SELECT
    year, month,
    CAST(row_number() OVER best_first AS INT) AS place,
    product_id, product_name, category,
    count(*) AS sales_count,
    CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
FROM {{dated_facts}} JOIN dim_products USING (product_id)
GROUP BY year, month, product_id, product_name, category
WINDOW best_first AS (PARTITION BY year, month ORDER BY sum(total_amount) DESC NULLS LAST, product_id)
QUALIFY place <= 5
