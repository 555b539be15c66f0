SELECT
    count(*) AS total_sales,
    CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_revenue,
    CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
    CAST(sum(quantity) AS BIGINT) AS total_items_sold
FROM fact_sales
