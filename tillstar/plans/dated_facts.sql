-- The facts on a day of the calendar, with that day's attributes.
SELECT * FROM fact_sales JOIN {{calendar_days}} USING (date_key)
