SELECT
    min(id) AS first_id, max(id) AS last_id, customer_email, product_name, sale_date,
    count(*) AS row_count, count(*) FILTER (NOT processed) AS pending_count
FROM staging_sales
GROUP BY customer_email, product_name, sale_date
HAVING count(*) > 1
