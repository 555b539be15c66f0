WITH sales AS (
    SELECT customer_email AS email, product_name, date_key, quantity, unit_price, total_amount, true AS staged
    FROM staging_sales LEFT JOIN {{parsed_dates}} USING (sale_date)
    WHERE processed
    UNION ALL
    SELECT email, product_name, date_key, quantity, unit_price, total_amount, false
    FROM fact_sales LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id)
)
SELECT * EXCLUDE (staged), count(*) FILTER (staged) AS staged_count, count(*) FILTER (NOT staged) AS fact_count
FROM sales
GROUP BY ALL
HAVING staged_count <> fact_count
