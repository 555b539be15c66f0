-- The summary, the correlations and the trend of "cells" as one list.
WITH columns AS (FROM {{column_figures}}),
lines AS (
    SELECT
        dataset, x.column_name AS column_a, y.column_name AS column_b,
        nullif(regr_slope(y.v, x.v) FILTER (isfinite(x.v) AND isfinite(y.v)), 'NaN') AS slope,
        nullif(regr_intercept(y.v, x.v) FILTER (isfinite(x.v) AND isfinite(y.v)), 'NaN') AS intercept
    FROM cells x JOIN cells y USING (dataset, row_no)
    WHERE x.ordinal = 1 AND y.ordinal = 2
    GROUP BY ALL
)
SELECT dataset, 'correlation' AS statistic, column_a, column_b, correlation AS result
FROM {{pair_correlations}}
WHERE in_order
UNION ALL
SELECT
    dataset, unnest(['missing', 'min', 'q1', 'median', 'mean', 'q3', 'max']), column_name, column_name,
    unnest([missing_count, min_value, q1, median, mean, q3, max_value])
FROM columns
UNION ALL
SELECT dataset, unnest(['slope', 'intercept']), column_a, column_b, unnest([slope, intercept]) FROM lines
