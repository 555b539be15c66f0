SELECT column_name, level_text, count(*) AS row_count
FROM store_metrics
UNPIVOT INCLUDE NULLS (level_text FOR column_name IN (store_code, store_format, business_day, remark))
GROUP BY ALL
