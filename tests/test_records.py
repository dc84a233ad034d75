"""Brace-record framing and field counts: hand-made files, a brute-force scanner and SQL."""

import pytest

from planar.plans import record_jobs as J
from planar.plans import records_sql as Q
from planar.sources import records as R
from tests import tables as T
from tests.helpers import assert_same, duck, sql_rows, sf_dir


def frame(spark, folder, chunk=R.CHUNK_LINES):
    recs, tails = R._frame(R.record_lines(spark, folder), chunk)
    return sorted(tuple(r) for r in recs.collect()), sorted(tuple(r) for r in tails.collect())


def brute(files):
    recs, tails = [], []
    for path, text in files.items():
        i = 0
        while True:
            a = text.find("{", i)
            if a < 0:
                break
            b = text.find("}", a)
            if b < 0:
                tails.append((path, len(text[:a].encode()), text[a:]))
                break
            recs.append((path, len(text[:b + 1].encode()), text[a:b + 1]))
            i = b + 1
    return sorted(recs), sorted(tails)


# Small made-up export snippets covering arrays, nesting, quotes, truncation and line endings.
CASES = {
    "array": '[{"a":1},\n{"a":2}]',
    "nested": '{"b":{"c":2},"d":3}',
    "quoted": '{"e":"x}y"}',
    "truncated": '{"a":1},{"z":',
    "multiline": '{0,1,2,3,4,5,6,7,\n "k": 5,9}',
    "short_field": "{0,1,2,3,4,5,6,7,8}",
    "quoted_comma": '{"a,b",1,2,3,4,5,6,7,8}',
    "crlf_and_unicode": 'junk } here\r\n{\r\n  "name": "Ørør 岡",\r\n  "x": 1\r\n}\r\n\n{ "open": {',
}


@pytest.mark.parametrize("chunk", [1, 2, 1024])
def test_framing_matches_a_sequential_scan(spark, scratch_dir, chunk):
    rows = [r for name, text in CASES.items() for r in T.record_file(name, text)]
    folder = T.write_tables(scratch_dir, record_lines=rows)
    assert frame(spark, folder, chunk) == brute(CASES)


def test_golden_records(spark, scratch_dir):
    rows = [r for name, text in CASES.items() for r in T.record_file(name, text)]
    folder = T.write_tables(scratch_dir, record_lines=rows)
    recs, tails = frame(spark, folder)
    got = {(p, r) for p, _, r in recs}
    assert ("array", '{"a":1}') in got and ("array", '{"a":2}') in got
    assert ("nested", '{"b":{"c":2}') in got and ("quoted", '{"e":"x}') in got
    assert [(p, o) for p, o, _ in recs if p == "truncated"] == [("truncated", 7)]
    assert ("truncated", 8, '{"z":') in tails
    fields = {r["path"]: r["field"] for r in J.extract_record_field(spark, folder).collect()}
    assert fields["multiline"] == '\n "k": 5' and fields["short_field"] == "8}" and fields["quoted_comma"] == "7"
    assert fields["array"] is None


def test_many_small_splits(spark, scratch_dir):
    # 500 pretty-printed made-up records with multi-byte text, read with tiny input splits.
    text = "\n".join("{\n  \"id\": %d,\n  \"name\": \"Ře川 %d\",\n  \"zone\": \"QZ-%02d\"\n}" % (i, i, i % 7) for i in range(500))
    folder = T.write_tables(scratch_dir, record_lines=T.record_file("big.json", text))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "701")
    try:
        recs, _ = frame(spark, folder, 16)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert recs == brute({"big.json": text})[0] and len({r for _, _, r in recs}) == 500


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_framing_on_tables(spark, data):
    d = sf_dir(data)
    files = {}
    for p, _, line in duck(d).execute("SELECT path, line_no, line FROM record_lines ORDER BY path, line_no").fetchall():
        files.setdefault(p, []).append(line)
    assert frame(spark, d, 64) == brute({p: "\n".join(ls) for p, ls in files.items()})


SQL_CASES = [
    (J.brace_field_count, Q.FIELD_COUNTS), (J.count_by_record_field, Q.FIELD_COUNTS),
    (J.field_count_lines, Q.FIELD_COUNT_LINES), (J.field_count_by_file, Q.FIELD_COUNTS_BY_FILE),
    (J.top_record_fields, Q.TOP_FIELDS), (J.record_field_summary, Q.FIELD_SUMMARY),
    (J.repeated_records, Q.REPEATED_RECORDS), (J.records_per_file, Q.RECORDS_PER_FILE),
    (J.unterminated_tails, Q.UNTERMINATED_TAILS),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, data, job, sql):
    d = sf_dir(data)
    assert_same(job(spark, d), sql_rows(d, sql))


def test_short_records_and_distinct_estimates(spark):
    d = sf_dir("sf0.001")
    short = J.short_records(spark, d).collect()
    assert all(r["pieces"] < 9 for r in short)
    summary = J.record_field_summary(spark, d).first()
    assert summary["short"] == len(short)
    per_file = sql_rows(d, Q.FIELD_COUNTS_BY_FILE).groupby("path").size().to_dict()
    for r in J.approx_distinct_fields_per_file(spark, d).collect():
        assert abs(r["estimate"] - per_file[r["path"]]) <= max(1, 0.05 * per_file[r["path"]])
