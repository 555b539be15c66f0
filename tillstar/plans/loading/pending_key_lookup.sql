SELECT
    id AS staging_id,
    (SELECT min(customer_id) FROM dim_customers c WHERE c.email = s.customer_email) AS customer_id,
    (SELECT min(product_id) FROM dim_products p WHERE p.product_name = s.product_name) AS product_id
FROM staging_sales s
WHERE NOT processed
