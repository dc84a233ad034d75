"""SQL (DuckDB) stating the expected results for the spatial jobs: plain theta joins over the parsed tables."""

from planar.plans.parsing_sql import DEFAULT_WINDOW, POINT_ROWS, RECT_ROWS

_BASE = f"WITH {POINT_ROWS}, {RECT_ROWS}"

READ_POINTS = f"{_BASE} SELECT src, line, x, y, reason FROM points"

READ_RECTANGLES = f"{_BASE} SELECT src, line, rect_id, x1, y1, x2, y2, reason FROM rect_parsed"

JOIN_PAIRS = f"""{_BASE}
SELECT r.rect_id, p.x, p.y FROM valid_points p
JOIN rects r ON p.x BETWEEN r.x1 AND r.x2 AND p.y BETWEEN r.y1 AND r.y2"""

JOIN_PAIRS_IN_DEFAULT_WINDOW = f"""{_BASE}, {DEFAULT_WINDOW}
SELECT r.rect_id, p.x, p.y FROM valid_points p
JOIN chosen_window w ON p.x BETWEEN w.x1 AND w.x2 AND p.y BETWEEN w.y1 AND w.y2
JOIN rects r ON p.x BETWEEN r.x1 AND r.x2 AND p.y BETWEEN r.y1 AND r.y2"""

POINTS_IN_DEFAULT_WINDOW = f"""{_BASE}, {DEFAULT_WINDOW}
SELECT p.src, p.x, p.y FROM valid_points p
JOIN chosen_window w ON p.x BETWEEN w.x1 AND w.x2 AND p.y BETWEEN w.y1 AND w.y2"""

JOIN_PAIR_LINES = f"""{_BASE}
SELECT r.rect_id || chr(9) || '(' || CAST(p.x AS VARCHAR) || ',' || CAST(p.y AS VARCHAR) || ')' AS line
FROM valid_points p
JOIN rects r ON p.x BETWEEN r.x1 AND r.x2 AND p.y BETWEEN r.y1 AND r.y2"""

RECTANGLE_COLUMNS = f"""{_BASE}
SELECT rect_id, unnest(range(x1, x2 + 1)) AS x, y1, y2 FROM rects WHERE x1 <= x2 AND y1 <= y2"""

_WINDOW_BOXES = """
win AS (
  SELECT window_id,
         CASE WHEN x1 IS NULL AND y1 IS NULL AND x2 IS NULL AND y2 IS NULL THEN 'no_window'
              WHEN x1 IS NULL OR y1 IS NULL OR x2 IS NULL OR y2 IS NULL THEN 'rejected'
              ELSE 'ok' END AS status,
         x1, y1, x2, y2
  FROM window_args
),
pairs AS (
  SELECT r.rect_id, p.x, p.y FROM valid_points p
  JOIN rects r ON p.x BETWEEN r.x1 AND r.x2 AND p.y BETWEEN r.y1 AND r.y2
)"""

PAIRS_IN_EVERY_WINDOW = f"""{_BASE}, {_WINDOW_BOXES}
SELECT w.window_id, q.rect_id, q.x, q.y FROM pairs q JOIN win w
  ON w.status = 'no_window' OR (w.status = 'ok' AND q.x BETWEEN w.x1 AND w.x2 AND q.y BETWEEN w.y1 AND w.y2)"""

WINDOW_COUNTS = f"""{_BASE}, {_WINDOW_BOXES},
pin AS (
  SELECT w.window_id, count(*) AS points FROM valid_points p JOIN win w
    ON w.status = 'no_window' OR (w.status = 'ok' AND p.x BETWEEN w.x1 AND w.x2 AND p.y BETWEEN w.y1 AND w.y2)
  GROUP BY w.window_id
),
qin AS (
  SELECT w.window_id, count(*) AS pairs, count(DISTINCT q.rect_id) AS rects FROM pairs q JOIN win w
    ON w.status = 'no_window' OR (w.status = 'ok' AND q.x BETWEEN w.x1 AND w.x2 AND q.y BETWEEN w.y1 AND w.y2)
  GROUP BY w.window_id
)
SELECT w.window_id, w.status,
       CASE WHEN w.status <> 'rejected' THEN coalesce(pin.points, 0) END AS points,
       CASE WHEN w.status <> 'rejected' THEN coalesce(qin.pairs, 0) END AS pairs,
       CASE WHEN w.status <> 'rejected' THEN coalesce(qin.rects, 0) END AS rects
FROM win w LEFT JOIN pin USING (window_id) LEFT JOIN qin USING (window_id)"""

RECTANGLES_RANKED_IN_WINDOWS = f"""{_BASE}, {_WINDOW_BOXES},
held AS (
  SELECT w.window_id, q.rect_id, count(*) AS n FROM pairs q JOIN win w
    ON w.status = 'no_window' OR (w.status = 'ok' AND q.x BETWEEN w.x1 AND w.x2 AND q.y BETWEEN w.y1 AND w.y2)
  GROUP BY ALL
)
SELECT window_id, CAST(row_number() OVER (PARTITION BY window_id ORDER BY n DESC, rect_id COLLATE "binary") AS INTEGER) AS rank,
       rect_id, n
FROM held"""

POINTS_PER_RECTANGLE = f"""{_BASE}
SELECT r.rect_id, count(*) AS n, count(DISTINCT (p.x, p.y)) AS locations
FROM valid_points p JOIN rects r ON p.x BETWEEN r.x1 AND r.x2 AND p.y BETWEEN r.y1 AND r.y2
GROUP BY r.rect_id"""

TOP_RECTANGLES = f"""{_BASE},
ppr AS (
  SELECT r.rect_id, count(*) AS n
  FROM valid_points p JOIN rects r ON p.x BETWEEN r.x1 AND r.x2 AND p.y BETWEEN r.y1 AND r.y2
  GROUP BY r.rect_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, rect_id COLLATE "binary" ASC) AS INTEGER) AS rank, rect_id, n FROM ppr
) WHERE rank <= 100"""

EMPTY_RECTANGLES = f"""{_BASE}
SELECT r.rect_id, r.x1, r.y1, r.x2, r.y2 FROM rects r
WHERE r.x1 <= r.x2 AND r.y1 <= r.y2
  AND NOT EXISTS (SELECT 1 FROM valid_points p WHERE p.x BETWEEN r.x1 AND r.x2 AND p.y BETWEEN r.y1 AND r.y2)"""

COVERAGE_DEPTH = f"""{_BASE},
loc AS (SELECT x, y, count(*) AS n FROM valid_points GROUP BY x, y),
dep AS (
  SELECT l.x, l.y, count(*) AS depth FROM loc l
  JOIN rects r ON l.x BETWEEN r.x1 AND r.x2 AND l.y BETWEEN r.y1 AND r.y2 GROUP BY l.x, l.y
)
SELECT l.x, l.y, l.n, coalesce(d.depth, 0) AS depth FROM loc l LEFT JOIN dep d USING (x, y)"""

GRID_CELL_COUNTS = f"""{_BASE}
SELECT CAST(floor(x / 100) AS BIGINT) AS cell_x, CAST(floor(y / 100) AS BIGINT) AS cell_y, count(*) AS n
FROM valid_points GROUP BY 1, 2"""

HOT_LOCATIONS = f"""{_BASE},
loc AS (SELECT x, y, count(*) AS n FROM valid_points GROUP BY x, y),
tot AS (SELECT sum(n) AS total FROM loc)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, x ASC, y ASC) AS INTEGER) AS rank, x, y, n,
         n / (SELECT total FROM tot) AS share
  FROM loc
) WHERE rank <= 20"""

PAIRS_PER_POINT_FILE = f"""{_BASE},
dep AS (
  SELECT l.x, l.y, count(*) AS depth FROM (SELECT DISTINCT x, y FROM valid_points) l
  JOIN rects r ON l.x BETWEEN r.x1 AND r.x2 AND l.y BETWEEN r.y1 AND r.y2 GROUP BY l.x, l.y
),
stats AS (
  SELECT p.src, count(*) AS points, count(*) FILTER (WHERE d.depth > 0) AS matched,
         coalesce(sum(d.depth), 0) AS pairs
  FROM valid_points p LEFT JOIN dep d USING (x, y) GROUP BY p.src
)
SELECT f.src, coalesce(points, 0) AS points, coalesce(matched, 0) AS matched, coalesce(pairs, 0) AS pairs
FROM (SELECT DISTINCT src FROM point_lines) f LEFT JOIN stats USING (src)"""

REPEATED_RECTANGLE_IDS = f"""{_BASE}
SELECT rect_id, count(*) AS lines, count(DISTINCT (x1, y1, x2, y2)) AS boxes
FROM rects GROUP BY rect_id HAVING count(*) >= 2"""
