WITH amounts AS (
    SELECT category, CAST(total_amount AS DOUBLE) AS v, total_amount
    FROM fact_sales JOIN dim_products USING (product_id)
)
SELECT
    category, count(v) AS value_count, count(*) - count(v) AS missing_count,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    CAST(sum(total_amount) AS DOUBLE) / count(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM amounts
GROUP BY category
