WITH cells AS (FROM {{metric_cells}})
SELECT * EXCLUDE (dataset) FROM {{column_figures}}
