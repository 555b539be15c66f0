-- Every check of every table, with its issue if it has one.
WITH profile AS (FROM {{null_profile}})
SELECT
    table_name, ordinal, 'null_checks' AS check_name, column_name, null_count AS found,
    CASE WHEN null_count > 0 THEN format('Column {} has {} null values', column_name, null_count) END AS issue
FROM profile
UNION ALL
SELECT table_name, 0, 'total_records', NULL, total_records, NULL FROM profile WHERE ordinal = 1
UNION ALL
SELECT
    'staging_sales', 12, 'potential_duplicates', NULL, count(*),
    CASE WHEN count(*) > 0 THEN format('Found {} potential duplicate records', count(*)) END
FROM {{duplicate_groups}}
