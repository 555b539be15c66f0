SELECT
    sale_date, count(*) AS row_count, date_form, full_date, date_key,
    (year(full_date) IN (2023, 2024)) IS TRUE AS in_calendar
FROM staging_sales LEFT JOIN {{parsed_dates}} USING (sale_date)
WHERE sale_date IS NOT NULL
GROUP BY ALL
