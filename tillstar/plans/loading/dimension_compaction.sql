WITH members AS (
    SELECT
        'dim_customers' AS table_name,
        customer_id AS removed_id,
        min(customer_id) OVER (PARTITION BY customer_name, email) AS kept_id,
        (SELECT count(*) FROM fact_sales f WHERE f.customer_id = c.customer_id) AS facts_moved
    FROM dim_customers c
    UNION ALL
    SELECT
        'dim_products',
        product_id,
        min(product_id) OVER (PARTITION BY product_name, category),
        (SELECT count(*) FROM fact_sales f WHERE f.product_id = p.product_id)
    FROM dim_products p
)
SELECT * FROM members WHERE removed_id <> kept_id
