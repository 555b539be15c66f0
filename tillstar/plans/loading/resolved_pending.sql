-- The pending rows with the keys that a load finds for them, and the reason if it rejects them.
WITH customers AS (
    SELECT email, min(customer_id) AS customer_id
    FROM (FROM dim_customers UNION ALL BY NAME FROM {{new_customers}})
    GROUP BY email
), products AS (
    SELECT product_name, min(product_id) AS product_id
    FROM (FROM dim_products UNION ALL BY NAME FROM {{new_products}})
    GROUP BY product_name
)
SELECT s.*, customer_id, product_id, date_key, CASE
    WHEN customer_id IS NULL THEN 'customer'
    WHEN product_id IS NULL THEN 'product'
    WHEN date_key IS NULL THEN 'date'
END AS reject_reason
FROM staging_sales s
LEFT JOIN customers ON email = customer_email
LEFT JOIN products USING (product_name)
LEFT JOIN {{parsed_dates}} USING (sale_date)
WHERE NOT processed
