"""SQL (DuckDB) stating the expected results of jobs over the whole map, by comparing everything with everything."""

from planar.plans.parsing_sql import POINT_ROWS, RECT_ROWS

_BOXES = "boxes AS (SELECT DISTINCT rect_id, x1, y1, x2, y2 FROM rects WHERE x1 <= x2 AND y1 <= y2)"

RECTANGLE_OVERLAPS = f"""WITH {RECT_ROWS}, {_BOXES}
SELECT a.rect_id AS rect_a, b.rect_id AS rect_b, greatest(a.x1, b.x1) AS x1, greatest(a.y1, b.y1) AS y1,
       least(a.x2, b.x2) AS x2, least(a.y2, b.y2) AS y2
FROM boxes a JOIN boxes b ON a.rect_id < b.rect_id AND a.x1 <= b.x2 AND b.x1 <= a.x2 AND a.y1 <= b.y2 AND b.y1 <= a.y2"""

NEAREST_RECTANGLE = f"""WITH {POINT_ROWS}, {RECT_ROWS}, {_BOXES},
locations AS (SELECT x, y, count(*) AS n FROM valid_points GROUP BY x, y),
gaps AS (SELECT x, y, n, rect_id, greatest(x1 - x, x - x2, 0) AS dx, greatest(y1 - y, y - y2, 0) AS dy FROM locations, boxes),
best AS (SELECT x, y, n, min({{'square': dx * dx + dy * dy, 'id': rect_id}}) AS nearest FROM gaps GROUP BY x, y, n)
SELECT x, y, n, nearest.id AS rect_id, sqrt(nearest.square) AS distance FROM best"""

POINT_TILES = f"""WITH {POINT_ROWS},
counts AS (
  SELECT level, x >> level AS tile_x, y >> level AS tile_y, count(*) AS n
  FROM valid_points, (SELECT unnest(range(15)) AS level) GROUP BY ALL
)
SELECT CAST(1 << t.level AS INTEGER) AS side, t.tile_x, t.tile_y, t.n
FROM counts t LEFT JOIN counts up ON up.level = t.level + 1 AND up.tile_x = t.tile_x >> 1 AND up.tile_y = t.tile_y >> 1
WHERE (t.n <= 10000 OR t.level = 0) AND (up.n IS NULL OR up.n > 10000)"""

HOT_SPOT_SCORES = f"""WITH {POINT_ROWS},
placed AS (SELECT CAST(landed_at AS DATE) AS day, (x - 1) // 100 AS cell_x, (y - 1) // 100 AS cell_y
           FROM valid_points JOIN latest USING (src) WHERE x BETWEEN 1 AND 10000 AND y BETWEEN 1 AND 10000),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS no FROM (SELECT DISTINCT day FROM placed)),
counts AS (SELECT no, cell_x, cell_y, count(*) AS n FROM placed JOIN days USING (day) GROUP BY ALL),
cubes AS (SELECT day, no, cell_x, cell_y, coalesce(n, 0) AS n
          FROM (SELECT * FROM days, (SELECT unnest(range(100)) AS cell_x), (SELECT unnest(range(100)) AS cell_y)) LEFT JOIN counts USING (no, cell_x, cell_y)),
steps AS (SELECT unnest([-1, 0, 1]) AS step),
sums AS (SELECT a.day, a.cell_x, a.cell_y, any_value(a.n) AS n, sum(b.n) AS around, count(*) AS w
         FROM cubes a, steps s, steps t, steps u, cubes b
         WHERE b.no = a.no + s.step AND b.cell_x = a.cell_x + t.step AND b.cell_y = a.cell_y + u.step GROUP BY ALL),
overall AS (SELECT count(*) AS total, avg(n) AS mean, stddev_pop(n) AS spread FROM cubes)
SELECT day, cell_x, cell_y, n, CAST(around AS BIGINT) AS around,
       CASE WHEN spread > 0 AND w < total THEN (around - mean * w) / (spread * sqrt((total * w - w * w) / (total - 1))) END AS score
FROM sums, overall"""
