SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INT) AS place, *
FROM {{product_revenue}}
QUALIFY place <= 5
