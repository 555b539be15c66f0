-- The customers that a load of the pending rows adds.
SELECT
    (SELECT coalesce(max(customer_id), 0) FROM dim_customers) + row_number() OVER (ORDER BY min(id)) AS customer_id,
    customer_name,
    customer_email AS email
FROM staging_sales s
WHERE NOT processed AND customer_name IS NOT NULL AND NOT EXISTS (
    FROM dim_customers c WHERE c.customer_name = s.customer_name AND c.email IS NOT DISTINCT FROM s.customer_email
)
GROUP BY customer_name, customer_email
