-- The correlation of each two columns in "cells", over the rows that have a value in every column.
WITH complete AS (
    SELECT * REPLACE (CASE WHEN bool_and(v IS NOT NULL) OVER (PARTITION BY dataset, row_no) THEN v END AS v) FROM cells
)
SELECT
    dataset, a.column_name AS column_a, b.column_name AS column_b, a.ordinal < b.ordinal AS in_order,
    count(a.v) AS complete_rows,
    CASE
        WHEN count(a.v) < 2 THEN NULL
        WHEN column_a = column_b THEN 1
        WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) AND bool_and(isfinite(a.v) AND isfinite(b.v))
            THEN corr(a.v, b.v) FILTER (isfinite(a.v) AND isfinite(b.v))
    END AS correlation
FROM complete a JOIN complete b USING (dataset, row_no)
GROUP BY dataset, column_a, column_b, in_order
