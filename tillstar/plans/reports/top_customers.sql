SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INT) AS place, *
FROM {{customer_spend}}
QUALIFY place <= 10
