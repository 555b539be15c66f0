WITH shifted AS (SELECT x - min(x) OVER () AS dx, y - min(y) OVER () AS dy FROM {{trend_points}}),
cells AS (
    SELECT
        CAST(if(dx = 0, 0, least(floor(80 * dx / max(dx) OVER ()), 79)) AS INT) AS x_cell,
        CAST(if(dy = 0, 0, least(floor(80 * dy / max(dy) OVER ()), 79)) AS INT) AS y_cell
    FROM shifted
)
SELECT x_cell, y_cell, count(*) AS point_count FROM cells GROUP BY ALL
