SELECT
    CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END AS grain,
    category, subcategory,
    count(*) AS sales_count,
    count(DISTINCT customer_id) AS customer_count,
    CAST(sum(quantity) AS BIGINT) AS items_sold,
    CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue,
    CAST(sum(profit) AS DECIMAL(30, 3)) AS profit
FROM fact_sales JOIN dim_products USING (product_id)
GROUP BY ROLLUP (category, subcategory)
HAVING count(*) > 0
