"""SQL (DuckDB) stating the expected results for the quality reports, seed checks and single-round k-means."""

from planar.plans.parsing_sql import POINT_ROWS, POINT_ROWS_DOUBLE, RECT_ROWS, SEED_ROWS

POINT_LINE_QUALITY = f"""WITH {POINT_ROWS},
dl AS (SELECT src, count(DISTINCT landed_at) AS deliveries FROM point_lines GROUP BY src)
SELECT src, deliveries, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'blank') AS blank,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number
FROM points JOIN dl USING (src) GROUP BY src, deliveries"""

RECT_LINE_QUALITY = f"""WITH {RECT_ROWS}
SELECT src, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NULL AND (x1 > x2 OR y1 > y2)) AS inverted,
       count(*) FILTER (WHERE reason = 'blank') AS blank,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'empty_id') AS empty_id,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number
FROM rect_parsed GROUP BY src"""

REDELIVERED_POINT_FILES = """WITH
d AS (SELECT src, landed_at, list(line ORDER BY line) AS content FROM point_lines GROUP BY src, landed_at),
f AS (SELECT src, count(*) AS deliveries, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
             count(DISTINCT content) = 1 AS same_content
      FROM d GROUP BY src)
SELECT * FROM f WHERE deliveries >= 2"""

READ_POINTS_DOUBLE = f"WITH {POINT_ROWS_DOUBLE} SELECT src, line, x, y, reason FROM points"

SEED_SET_VALIDATION = f"""WITH {SEED_ROWS}
SELECT set_id, k, reason IS NULL AS valid, reason FROM seed_sets"""

_CHOSEN_SET = """chosen AS (SELECT min(set_id) AS set_id FROM seed_sets WHERE reason IS NULL),
centres AS (SELECT c.cluster_id, c.cx, c.cy FROM seed_centres c JOIN chosen USING (set_id))"""

READ_SEED_CENTROIDS = f"""WITH {SEED_ROWS}, {_CHOSEN_SET}
SELECT cluster_id, cx, cy FROM centres"""

_ASSIGNED = f"""WITH {POINT_ROWS_DOUBLE}, {SEED_ROWS}, {_CHOSEN_SET},
pv AS (SELECT row_number() OVER () AS rid, src, x, y FROM points WHERE reason IS NULL),
scored AS (
  SELECT pv.rid, pv.src, pv.x, pv.y, c.cluster_id,
         sqrt((pv.x - c.cx) * (pv.x - c.cx) + (pv.y - c.cy) * (pv.y - c.cy)) AS distance
  FROM pv, centres c
),
assigned AS (
  SELECT rid, any_value(src) AS src, any_value(x) AS x, any_value(y) AS y,
         arg_min(cluster_id, (distance, cluster_id)) AS cluster_id, min(distance) AS distance
  FROM scored GROUP BY rid
)"""

ASSIGN_NEAREST = f"""{_ASSIGNED}
SELECT src, x, y, cluster_id, distance FROM assigned"""

KMEANS_ONE_ROUND = f"""{_ASSIGNED}
SELECT cluster_id, count(*) AS n, avg(x) AS cx, avg(y) AS cy FROM assigned GROUP BY cluster_id"""

CLUSTER_SUMS_BY_FILE = f"""{_ASSIGNED}
SELECT src, cluster_id, sum(x) AS sum_x, sum(y) AS sum_y, count(*) AS n FROM assigned GROUP BY src, cluster_id"""

POINT_TABLE = f"""WITH {POINT_ROWS}
SELECT p.src, l.landed_at, p.x, p.y FROM points p JOIN latest l USING (src) WHERE p.reason IS NULL"""

PAIRS_BY_FILE = f"""WITH {POINT_ROWS}, {RECT_ROWS}
SELECT p.src, r.rect_id, p.x, p.y FROM valid_points p
JOIN rects r ON p.x BETWEEN r.x1 AND r.x2 AND p.y BETWEEN r.y1 AND r.y2"""
