-- The facts that a load of the pending rows adds, without their generated id and time.
SELECT
    id AS staging_id, customer_id, product_id, date_key, quantity, unit_price, total_amount,
    CAST(0 AS DECIMAL(18, 2)) AS discount,
    CAST(CAST(total_amount AS DECIMAL(20, 2)) * 0.2 AS DECIMAL(20, 3)) AS profit
FROM {{resolved_pending}}
WHERE reject_reason IS NULL
