"""SQL (DuckDB dialect) stating the expected results for the line-parsing rules, as reusable CTE bodies.

The raw tables are expected as views named after them (point_lines, rect_lines,
seed_lines, window_args, record_lines). These constants restate the reader rules
independently of the Spark code so tests can compare the two.
"""

# Points of the latest delivery of each file, cleaned, split and checked.
POINT_ROWS = r"""
latest AS (SELECT src, max(landed_at) AS landed_at FROM point_lines GROUP BY src),
cleaned_points AS (
  SELECT pl.src, pl.landed_at, pl.line,
         CASE WHEN ends_with(b, chr(13)) THEN substr(b, 1, length(b) - 1) ELSE b END AS t
  FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS b
        FROM point_lines) pl
  JOIN latest USING (src, landed_at)
),
split_points AS (
  SELECT src, landed_at, line, t, string_split(t, ',') AS p FROM cleaned_points
),
point_rows AS (
  SELECT src, landed_at, line,
    CASE WHEN trim(t, ' ') = '' THEN 'blank'
         WHEN len(p) < 2 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(trim(p[1], ' '), '[+-]?[0-9]{1,18}')
               AND regexp_full_match(trim(p[2], ' '), '[+-]?[0-9]{1,18}')) THEN 'bad_number'
    END AS reason,
    p
  FROM split_points
),
points AS (
  SELECT src, line, reason,
         CASE WHEN reason IS NULL THEN CAST(trim(p[1], ' ') AS BIGINT) END AS x,
         CASE WHEN reason IS NULL THEN CAST(trim(p[2], ' ') AS BIGINT) END AS y
  FROM point_rows
),
valid_points AS (SELECT src, x, y FROM points WHERE reason IS NULL)
"""

DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# As POINT_ROWS with decimal coordinates.
POINT_ROWS_DOUBLE = POINT_ROWS.replace(
    r"""NOT (regexp_full_match(trim(p[1], ' '), '[+-]?[0-9]{1,18}')
               AND regexp_full_match(trim(p[2], ' '), '[+-]?[0-9]{1,18}'))""",
    f"""NOT (regexp_full_match(trim(p[1], ' '), '{DECIMAL_RE}')
               AND regexp_full_match(trim(p[2], ' '), '{DECIMAL_RE}'))""",
).replace("AS BIGINT) END AS x", "AS DOUBLE) END AS x").replace("AS BIGINT) END AS y", "AS DOUBLE) END AS y")

# Rectangle lines cleaned, split and checked; ``rects`` holds the valid rows.
RECT_ROWS = r"""
split_rects AS (
  SELECT src, line, t, string_split(t, ',') AS p
  FROM (SELECT src, line,
               CASE WHEN ends_with(b, chr(13)) THEN substr(b, 1, length(b) - 1) ELSE b END AS t
        FROM (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS b
              FROM rect_lines))
),
rect_rows AS (
  SELECT src, line, p,
    CASE WHEN trim(t, ' ') = '' THEN 'blank'
         WHEN len(p) < 5 THEN 'too_few_fields'
         WHEN trim(p[1], ' ') = '' THEN 'empty_id'
         WHEN NOT (regexp_full_match(trim(p[2], ' '), '[+-]?[0-9]{1,18}')
               AND regexp_full_match(trim(p[3], ' '), '[+-]?[0-9]{1,18}')
               AND regexp_full_match(trim(p[4], ' '), '[+-]?[0-9]{1,18}')
               AND regexp_full_match(trim(p[5], ' '), '[+-]?[0-9]{1,18}')) THEN 'bad_number'
    END AS reason
  FROM split_rects
),
rect_parsed AS (
  SELECT src, line, reason,
         CASE WHEN reason IS NULL THEN trim(p[1], ' ') END AS rect_id,
         CASE WHEN reason IS NULL THEN CAST(trim(p[2], ' ') AS BIGINT) END AS x1,
         CASE WHEN reason IS NULL THEN CAST(trim(p[3], ' ') AS BIGINT) END AS y1,
         CASE WHEN reason IS NULL THEN CAST(trim(p[4], ' ') AS BIGINT) END AS x2,
         CASE WHEN reason IS NULL THEN CAST(trim(p[5], ' ') AS BIGINT) END AS y2
  FROM rect_rows
),
rects AS (SELECT rect_id, x1, y1, x2, y2 FROM rect_parsed WHERE reason IS NULL)
"""

# Seed lines checked per line and per set; ``seed_sets`` gives validity per set_id.
SEED_ROWS = rf"""
seed_split AS (
  SELECT set_id, line, trim(line, ' ') = '' AS blank, regexp_split_to_array(line, '[,\t]') AS p
  FROM seed_lines
),
seed_parsed AS (
  SELECT set_id, line, blank,
         (len(p) >= 3 AND regexp_full_match(trim(p[1], ' '), '[+-]?[0-9]+')
          AND TRY_CAST(trim(p[1], ' ') AS INTEGER) IS NOT NULL
          AND regexp_full_match(trim(p[2], ' '), '{DECIMAL_RE}')
          AND regexp_full_match(trim(p[3], ' '), '{DECIMAL_RE}')) AS ok,
         p
  FROM seed_split
),
seed_centres AS (
  SELECT set_id, CAST(trim(p[1], ' ') AS INTEGER) AS cluster_id,
         CAST(trim(p[2], ' ') AS DOUBLE) AS cx, CAST(trim(p[3], ' ') AS DOUBLE) AS cy
  FROM seed_parsed WHERE NOT blank AND ok
),
seed_stats AS (
  SELECT s.set_id,
         count(*) FILTER (WHERE NOT blank) AS k,
         count(*) FILTER (WHERE NOT blank AND NOT ok) AS malformed,
         (SELECT count(DISTINCT c.cluster_id) FROM seed_centres c WHERE c.set_id = s.set_id) AS ids
  FROM seed_parsed s GROUP BY s.set_id
),
seed_sets AS (
  SELECT set_id, k,
         CASE WHEN k = 0 THEN 'empty' WHEN malformed > 0 THEN 'malformed_line'
              WHEN ids < k THEN 'repeated_id' END AS reason
  FROM seed_stats
)
"""

# The lowest window with four bounds and a proper box.
DEFAULT_WINDOW = r"""
chosen_window AS (
  SELECT * FROM window_args WHERE window_id = (
    SELECT min(window_id) FROM window_args
    WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
      AND x1 <= x2 AND y1 <= y2)
)
"""
