WITH cells AS MATERIALIZED (FROM {{metric_cells}})
SELECT column_a, column_b, complete_rows, correlation FROM {{pair_correlations}}
