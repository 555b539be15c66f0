SELECT
    product_id, product_name,
    count(*) AS sales_count,
    CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue,
    sum(CAST(cost AS DECIMAL(38, 2)) * quantity) AS cost_of_sales,
    revenue - cost_of_sales AS margin,
    CAST(sum(profit) AS DECIMAL(30, 3)) AS booked_profit
FROM fact_sales JOIN dim_products USING (product_id)
WHERE quantity IS NOT NULL AND total_amount IS NOT NULL AND cost IS NOT NULL
GROUP BY product_id, product_name
