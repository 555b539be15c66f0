SELECT
    sale_id, customer_name, email, product_name, category,
    full_date, year, quarter, month, week, day_name, is_weekend, quantity, total_amount, profit
FROM {{dated_facts}} JOIN dim_customers USING (customer_id) JOIN dim_products USING (product_id)
