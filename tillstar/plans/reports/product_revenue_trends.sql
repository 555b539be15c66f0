WITH points AS (
    SELECT product_id, (year - 2023) * 12 + month - 1 AS x, sum(total_amount) AS y
    FROM {{dated_facts}} JOIN dim_products USING (product_id)
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_id,
    count(*) AS month_count,
    CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept
FROM points
GROUP BY product_id
