WITH cells AS (
    SELECT
        '' AS dataset,
        sale_id AS row_no,
        unnest([1, 2, 3, 4, 5]) AS ordinal,
        unnest(['quantity', 'total_amount', 'unit_price', 'discount', 'profit']) AS column_name,
        unnest([CAST(quantity AS DOUBLE), total_amount, unit_price, discount, profit]) AS v
    FROM fact_sales
)
SELECT * EXCLUDE (dataset) FROM {{analysis_figures}}
UNION ALL SELECT 'rows', '', '', count(*) FROM fact_sales
UNION ALL SELECT 'columns', '', '', 5
