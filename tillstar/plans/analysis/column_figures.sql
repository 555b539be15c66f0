-- The summary of each column in a table "cells" that the enclosing statement defines.
SELECT
    dataset, column_name, count(v) AS value_count, count(*) - count(v) AS missing_count,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    favg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM cells
GROUP BY dataset, column_name
