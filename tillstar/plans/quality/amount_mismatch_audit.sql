SELECT
    id, quantity, unit_price, total_amount,
    CAST(unit_price AS DECIMAL(38, 2)) * quantity AS expected_amount,
    total_amount - expected_amount AS difference
FROM staging_sales
WHERE difference <> 0
