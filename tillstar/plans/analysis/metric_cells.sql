-- One row per row and numeric column of the store metrics. A missing value is null.
WITH names(list) AS (
    SELECT [
        'visitors', 'revenue', 'receipts', 'ad_spend', 'staff_hours', 'temperature', 'return_rate', 'meter_reading',
        'tax_rate'
    ]
)
SELECT
    '' AS dataset,
    row_no,
    generate_subscripts(list, 1) AS ordinal,
    unnest(list) AS column_name,
    nullif(unnest(CAST([
        visitors, revenue, receipts, ad_spend, staff_hours, temperature, return_rate, meter_reading, tax_rate
    ] AS DOUBLE[])), 'NaN') AS v
FROM (SELECT *, row_number() OVER () AS row_no FROM store_metrics), names
