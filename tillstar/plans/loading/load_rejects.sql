SELECT id AS staging_id, reject_reason, customer_email, product_name, sale_date
FROM {{resolved_pending}}
WHERE reject_reason IS NOT NULL
