-- The products that a load of the pending rows adds.
SELECT
    (SELECT coalesce(max(product_id), 0) FROM dim_products) + row_number() OVER (ORDER BY min(id)) AS product_id,
    product_name,
    category
FROM staging_sales s
WHERE NOT processed AND product_name IS NOT NULL AND NOT EXISTS (
    FROM dim_products p WHERE p.product_name = s.product_name AND p.category IS NOT DISTINCT FROM s.category
)
GROUP BY product_name, category
