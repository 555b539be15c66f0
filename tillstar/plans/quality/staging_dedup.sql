WITH grouped AS (
    SELECT *, min(id) OVER (PARTITION BY customer_email, product_name, sale_date) AS original_id FROM staging_sales
)
SELECT
    s.id,
    s.original_id,
    s.customer_name IS NOT DISTINCT FROM o.customer_name
        AND s.category IS NOT DISTINCT FROM o.category
        AND s.quantity IS NOT DISTINCT FROM o.quantity
        AND s.unit_price IS NOT DISTINCT FROM o.unit_price
        AND s.total_amount IS NOT DISTINCT FROM o.total_amount AS same_values
FROM grouped s JOIN staging_sales o ON o.id = s.original_id
WHERE NOT s.processed AND s.id <> o.id
