WITH broken(sale_id, key_column, key_value, total_amount) AS (
    SELECT sale_id, 'customer_id', customer_id, total_amount FROM fact_sales ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT sale_id, 'product_id', product_id, total_amount FROM fact_sales ANTI JOIN dim_products USING (product_id)
    UNION ALL
    SELECT sale_id, 'date_key', date_key, total_amount FROM fact_sales ANTI JOIN {{calendar_days}} USING (date_key)
)
SELECT sale_id, key_column, key_value, if(key_value IS NULL, 'missing', 'unmatched') AS problem, total_amount
FROM broken
