WITH filled AS (
    SELECT 'staging_sales' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM staging_sales
    UNION ALL BY NAME
    SELECT 'dim_customers' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM dim_customers
    UNION ALL BY NAME
    SELECT 'dim_products' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM dim_products
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM fact_sales
    UNION ALL BY NAME
    SELECT 'etl_jobs' AS table_name, count(*) AS total_records, count(COLUMNS(*)) FROM etl_jobs
)
SELECT
    table_name,
    CAST(ordinal_position AS INT) AS ordinal,
    column_name,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(data_type)
    END AS data_type,
    total_records,
    total_records - value_count AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, total_records)) INTO NAME column_name VALUE value_count)
JOIN information_schema.columns USING (table_name, column_name)
