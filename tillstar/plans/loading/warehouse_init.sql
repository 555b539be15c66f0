SELECT table_name, ordinal, column_name, data_type, total_records AS row_count FROM {{null_profile}}
UNION ALL
SELECT 'dim_time', *, 0 FROM (VALUES
    (1, 'date_key', 'int'),
    (2, 'full_date', 'date'),
    (3, 'year', 'int'),
    (4, 'quarter', 'int'),
    (5, 'month', 'int'),
    (6, 'week', 'int'),
    (7, 'day_of_week', 'int'),
    (8, 'day_name', 'string'),
    (9, 'month_name', 'string'),
    (10, 'is_weekend', 'boolean')
)
