WITH daily AS (FROM {{daily_category_revenue}}),
series AS (
    SELECT category, full_date, day_name, full_date - DATE '2023-01-01' AS t, coalesce(revenue, 0) AS v
    FROM (SELECT DISTINCT category FROM daily WHERE full_date <= DATE '2024-08-31')
    CROSS JOIN {{calendar_days}}
    LEFT JOIN daily USING (category, full_date)
), weekdays AS (
    SELECT category, day_name, avg(t) AS mean_t, avg(v) AS mean_v, regr_sxy(v, t) AS sxy, regr_sxx(v, t) AS sxx
    FROM series
    WHERE full_date <= DATE '2024-08-31'
    GROUP BY ALL
), models AS (
    SELECT *, sum(sxy) OVER (PARTITION BY category) / sum(sxx) OVER (PARTITION BY category) AS slope FROM weekdays
)
SELECT category, full_date, mean_v + slope * (t - mean_t) AS forecast, CAST(v AS DECIMAL(28, 2)) AS actual
FROM series JOIN models USING (category, day_name)
WHERE full_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
