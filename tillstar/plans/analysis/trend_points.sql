-- Revenue against visitors, where both are finite.
SELECT CAST(visitors AS DOUBLE) AS x, revenue AS y FROM store_metrics WHERE visitors IS NOT NULL AND isfinite(revenue)
