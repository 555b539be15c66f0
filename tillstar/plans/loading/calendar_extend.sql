WITH years AS (
    SELECT DISTINCT year(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS y
    FROM fact_sales
    WHERE date_key BETWEEN 10000101 AND 99991231
), days AS (
    SELECT CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
    FROM years
    WHERE y NOT IN (2023, 2024)
), keyed AS (
    SELECT d, CAST(strftime(d, '%Y%m%d') AS INT) AS date_key FROM days
)
SELECT
    date_key,
    d AS full_date,
    CAST(year(d) AS INT) AS year,
    CAST(quarter(d) AS INT) AS quarter,
    CAST(month(d) AS INT) AS month,
    CAST(week(d) AS INT) AS week,
    CAST(isodow(d) AS INT) AS day_of_week,
    dayname(d) AS day_name,
    monthname(d) AS month_name,
    isodow(d) >= 6 AS is_weekend,
    (SELECT count(*) FROM fact_sales f WHERE f.date_key = keyed.date_key) AS fact_count
FROM keyed
