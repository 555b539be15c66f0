WITH daily AS (FROM {{daily_category_revenue}}),
series AS (
    SELECT category, full_date, coalesce(revenue, 0) AS v
    FROM (SELECT DISTINCT category FROM daily)
    CROSS JOIN (SELECT DISTINCT full_date FROM daily)
    LEFT JOIN daily USING (category, full_date)
)
SELECT
    a.category AS category_a, b.category AS category_b, count(*) AS day_count,
    CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM series a JOIN series b ON a.full_date = b.full_date AND a.category < b.category
GROUP BY ALL
