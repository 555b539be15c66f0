WITH cells AS MATERIALIZED (FROM {{metric_cells}})
SELECT * EXCLUDE (dataset) FROM {{analysis_figures}}
UNION ALL SELECT 'rows', '', '', count(*) FROM store_metrics
UNION ALL SELECT 'columns', '', '', count(*) FROM (DESCRIBE store_metrics)
