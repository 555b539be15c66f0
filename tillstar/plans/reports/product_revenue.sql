SELECT product_id, product_name, category, count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
FROM fact_sales JOIN dim_products USING (product_id)
GROUP BY ALL
