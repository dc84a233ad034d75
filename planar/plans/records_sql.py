"""SQL (DuckDB) stating the expected results for the record-count jobs.

Each file's text is rebuilt with ``string_agg`` in line order; records are the
successive matches of ``{[^}]*}``, which starts at the first ``{`` and stops at
the next ``}`` whatever lies between, exactly the framing rule.
"""

_FILES = r"""
files AS (SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS t, count(*) AS lines FROM record_lines GROUP BY path),
recs AS (SELECT path, unnest(regexp_extract_all(t, '\{[^}]*\}')) AS record FROM files),
pieces AS (SELECT path, record, string_split(record, ',') AS p FROM recs)
"""

FIELD_COUNTS = f"""WITH {_FILES}
SELECT p[9] AS field, count(*) AS n FROM pieces WHERE len(p) >= 9 GROUP BY 1"""

FIELD_COUNT_LINES = f"""WITH {_FILES}
SELECT p[9] || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM pieces WHERE len(p) >= 9 GROUP BY p[9]"""

FIELD_COUNTS_BY_FILE = f"""WITH {_FILES}
SELECT path, p[9] AS field, count(*) AS n FROM pieces WHERE len(p) >= 9 GROUP BY 1, 2"""

TOP_FIELDS = f"""WITH {_FILES},
c AS (SELECT p[9] AS field, count(*) AS n FROM pieces WHERE len(p) >= 9 GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, field COLLATE "binary" ASC) AS INTEGER) AS rank, field, n FROM c)
WHERE rank <= 10"""

FIELD_SUMMARY = f"""WITH {_FILES}
SELECT count(*) AS records, count(*) FILTER (WHERE len(p) >= 9) AS counted,
       count(*) FILTER (WHERE len(p) < 9) AS short,
       count(DISTINCT CASE WHEN len(p) >= 9 THEN p[9] END) AS fields,
       (SELECT count(DISTINCT path) FROM record_lines) AS files
FROM pieces"""

REPEATED_RECORDS = f"""WITH {_FILES}
SELECT record, count(*) AS n, count(DISTINCT path) AS files FROM recs GROUP BY record HAVING count(*) >= 2"""

RECORDS_PER_FILE = f"""WITH {_FILES},
rs AS (SELECT path, count(*) AS records, max(strlen(record)) AS max_record_bytes FROM recs GROUP BY path)
SELECT f.path, CAST(strlen(f.t) AS BIGINT) AS bytes, f.lines, coalesce(rs.records, 0) AS records,
       CAST(coalesce(rs.max_record_bytes, 0) AS BIGINT) AS max_record_bytes
FROM files f LEFT JOIN rs USING (path)"""

UNTERMINATED_TAILS = f"""WITH {_FILES},
tl AS (SELECT path, t, regexp_extract(t, '\\{{[^}}]*$') AS tail FROM files)
SELECT path, CAST(strlen(t) - strlen(tail) AS BIGINT) AS start_offset, tail FROM tl WHERE tail <> ''"""
