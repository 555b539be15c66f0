WITH sales AS (
    SELECT customer_email AS email, product_name, date_key, quantity, unit_price, total_amount,
           id AS staging_id, NULL::VARCHAR AS sale_id
    FROM staging_sales LEFT JOIN {{parsed_dates}} USING (sale_date)
    WHERE processed
    UNION ALL
    SELECT email, product_name, date_key, quantity, unit_price, total_amount, NULL, sale_id
    FROM fact_sales LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id)
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY email, product_name, date_key, quantity, unit_price, total_amount, sale_id IS NULL
        ORDER BY staging_id, sale_id
    ) AS place
    FROM sales
)
SELECT if(sale_id IS NULL, 'requeued', 'removed') AS action, sale_id, staging_id, date_key, total_amount
FROM placed
QUALIFY count(*) OVER (PARTITION BY email, product_name, date_key, quantity, unit_price, total_amount, place) = 1
