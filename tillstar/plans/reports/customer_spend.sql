SELECT
    customer_id, customer_name, email,
    count(*) AS order_count,
    CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_spent,
    CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value
FROM fact_sales JOIN dim_customers USING (customer_id)
GROUP BY ALL
