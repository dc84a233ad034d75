"""JSON objects out of text that is cut into chunks, against trying every pair of braces."""

import json
import random

import pytest

from planar.plans import record_jobs as J
from planar.sources import json_objects
from tests import tables as T

KINDS = {"id": "bigint", "name": "string", "lat": "double"}


def objects_of(text):
    found, at = [], text.find("{")
    while at >= 0:
        end = at + 1
        for close in (i + 1 for i in range(at, len(text)) if text[i] == "}"):
            try:
                found.append((len(text[:close].encode()), json.loads(text[at:close])))
                end = close
                break
            except json.JSONDecodeError:
                pass
        at = text.find("{", end)
    return found


# Made-up exports: braces in quotes, nested and broken objects, text that looks like a record from the wrong start.
TEXTS = {
    "quoted": '[{"id":1,"name":"a}{b, \\"c"},\n{"id":2,"name":"é"}]',
    "nested": '{"id":3,\n"surface":{"id":9,\n"x":[{}]},\n"name":"n"}\n} junk {\n{"id":4}',
    "broken": '{"id":5,\n"name":"cut\n{"id":6}\n{"id":7,}{"id":8}{"id":',
    "two readings": '{"a":"{"}\n":1}{"id":10}',
    "quoted record": '{"name":"{\\"id\\":1}","id":11}{"id":12,"name":"{}"} {"name":"{}',
    "long": '{"id":13,\n' + "\n" * 300 + '"lat":1}{"id":14}',
}


@pytest.mark.parametrize("chunk_lines", [1, 2, 7, 4096])
def test_any_chunks_give_the_same_objects(spark, monkeypatch, chunk_lines):
    monkeypatch.setattr(json_objects, "AHEAD_LINES", 1)
    rng = random.Random(13)
    parts = ['{', '}', '"', '{"id":', '1', '}', ',', ':', '"name":', '"{}"', '\n', '\n', '{"id":2}', '\\"']
    texts = TEXTS | {f"random {i}": "".join(rng.choice(parts) for _ in range(60)) for i in range(25)}
    lines = [(path, i + 1, line) for path, text in texts.items() for i, line in enumerate(text.split("\n"))]
    table = spark.createDataFrame(lines, "path string, line_no long, line string")
    found = json_objects.read_json_objects(spark, table, {"id": "bigint"}, chunk_lines)
    number = lambda v: v if isinstance(v, int) else None
    expected = sorted((path, end, number(o.get("id"))) for path, text in texts.items() for end, o in objects_of(text))
    assert sorted(((r["path"], r["end_offset"], r["id"]) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_members_keep_their_type_or_are_null(spark):
    rows = ['{"id":1.0,"name":"a\\u00e9 ","lat":2}', '{"id":9223372036854775807,"lat":-1.5e1}', '{"id":9223372036854775808,"name":null}',
            '{"id":true,"name":7,"lat":"1"}', '{"id":1,"id":2,"ID":3,"name":"\\ud800"}', '{"id":NaN}', '{"id":' + "9" * 5000 + "}"]
    lines = spark.createDataFrame([("a", i + 1, row) for i, row in enumerate(rows)], "path string, line_no long, line string")
    found = sorted(json_objects.read_json_objects(spark, lines, KINDS).collect(), key=lambda r: r["end_offset"])
    assert [(r["id"], r["name"], r["lat"]) for r in found] == [
        (None, "aé ", 2.0), (9223372036854775807, None, -15.0), (None, None, None), (None, None, None), (2, "�", None), (None, None, None)]


def test_airfields_are_written(spark, scratch_dir):
    text = '[{"id":7,"ident":"K1","name":"A, B}","zone":"Z-1","runways":2,"lat":1.5}]'
    folder = T.write_tables(f"{scratch_dir}/in", record_lines=T.record_file("a.json", text))
    found = J.airfield_table(spark, folder, f"{scratch_dir}/out")
    assert found.columns == ["path", "end_offset", *J.AIRFIELD_COLUMNS]
    assert [tuple(r) for r in found.collect()] == [("a.json", len(text) - 1, 7, "K1", None, "A, B}", 1.5, None, None, None, "Z-1", None, 2)]
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 1
