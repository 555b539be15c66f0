-- The default calendar: every day of 2023 and 2024.
SELECT
    CAST(strftime(d, '%Y%m%d') AS INT) AS date_key,
    CAST(d AS DATE) AS full_date,
    CAST(year(d) AS INT) AS year,
    CAST(quarter(d) AS INT) AS quarter,
    CAST(month(d) AS INT) AS month,
    CAST(week(d) AS INT) AS week,
    dayname(d) AS day_name,
    monthname(d) AS month_name,
    isodow(d) >= 6 AS is_weekend
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS days(d)
