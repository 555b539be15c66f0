WITH numeric AS (
    SELECT visitors, revenue, receipts, ad_spend, staff_hours, temperature, return_rate, meter_reading, tax_rate
    FROM store_metrics
)
SELECT * FROM numeric WHERE NOT isnan(CAST(COLUMNS(*) AS DOUBLE))
