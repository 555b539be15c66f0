WITH months AS (
    SELECT category, year, month, year * 12 + month AS n, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
    FROM {{dated_facts}} JOIN dim_products USING (product_id)
    GROUP BY ALL
), bases AS (FROM months WHERE revenue > 0)
SELECT
    this.category, this.year, this.month, this.revenue,
    CAST(this.revenue - m.revenue AS DOUBLE) / CAST(m.revenue AS DOUBLE) AS month_growth,
    CAST(this.revenue - y.revenue AS DOUBLE) / CAST(y.revenue AS DOUBLE) AS year_growth
FROM months this
LEFT JOIN bases m ON m.category IS NOT DISTINCT FROM this.category AND m.n = this.n - 1
LEFT JOIN bases y ON y.category IS NOT DISTINCT FROM this.category AND y.n = this.n - 12
