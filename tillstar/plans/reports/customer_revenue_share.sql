SELECT
    customer_id,
    row_number() OVER best_first AS place,
    total_spent,
    sum(total_spent) OVER best_first AS running_spent,
    CAST(running_spent AS DOUBLE) / CAST(nullif(sum(total_spent) OVER (), 0) AS DOUBLE) AS running_share
FROM {{customer_spend}}
WHERE total_spent IS NOT NULL
WINDOW best_first AS (ORDER BY total_spent DESC, customer_id)
