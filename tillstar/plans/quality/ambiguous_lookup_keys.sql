WITH members(table_name, id, lookup_value, variant) AS (
    SELECT 'dim_customers', customer_id, email, customer_name FROM dim_customers
    UNION ALL
    SELECT 'dim_products', product_id, product_name, category FROM dim_products
)
SELECT
    table_name, min(id) AS chosen_id, lookup_value, count(*) AS member_count,
    count(DISTINCT [variant]) AS variant_count
FROM members
WHERE lookup_value IS NOT NULL
GROUP BY table_name, lookup_value
HAVING count(*) > 1
