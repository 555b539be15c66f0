WITH logical AS (
    SELECT unnest(['promo', 'audited']) AS column_name, unnest([promo, audited]) AS v FROM store_metrics
)
SELECT
    column_name, 'logical' AS column_kind, count(*) AS row_count,
    count(*) FILTER (NOT v) AS false_count, count(*) FILTER (v) AS true_count, count(*) - count(v) AS missing_count
FROM logical
GROUP BY column_name
UNION ALL
SELECT
    column_name, 'character', CAST(sum(row_count) AS BIGINT),
    NULL, NULL, CAST(sum(if(level_text IS NULL, row_count, 0)) AS BIGINT)
FROM {{level_counts}}
GROUP BY column_name
