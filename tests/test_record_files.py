"""Records from raw export files, cut into byte ranges of any size."""

import os
import random

import pytest

from planar.plans import record_jobs as J
from planar.sources.record_files import read_record_files


def records_of(text):
    found, at = [], text.find("{")
    while at >= 0 and text.find("}", at) >= 0:
        end = text.find("}", at) + 1
        found.append(text[at:end])
        at = text.find("{", end)
    return found


# Made-up exports: nesting, quoted braces, text outside records, open tails, marks and line ends.
EXPORTS = {
    "closed": '[{"a":1},\n{"b":{"c":"é}"}}]', "ends in a brace": '{"a":1}{"b":2}', "open tail": 'x}{"a":"日本"},{"b":', "tail like a record": "{1}{1",
    "no record": "} junk } \n", "empty": "", "marked": '﻿{"a":1},{"b"', "marked and closed": '﻿{"a":1}', "only open": "{", "crlf": "{1,\r\n2}\r\n"}


def write_files(folder, files):
    for i, text in enumerate(files):
        with open(os.path.join(folder, f"export-{i}.json"), "w", encoding="utf-8", newline="") as f:
            f.write(text)


@pytest.fixture()
def split_bytes(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


@pytest.mark.parametrize("size", [3, 7, 1 << 20])
def test_any_cut_gives_the_same_records(spark, scratch_dir, split_bytes, size):
    write_files(scratch_dir, EXPORTS.values())
    split_bytes(size)
    found = [r["record"] for r in read_record_files(spark, scratch_dir).collect()]
    assert sorted(found) == sorted(r for text in EXPORTS.values() for r in records_of(text))


def test_fields_of_one_long_line_are_counted_in_parts(spark, scratch_dir, split_bytes):
    rng = random.Random(12)
    record = lambda: "{" + ",".join(["é" * rng.randint(0, 9)] * rng.choice([3, 8, 8, 8]) + [f'"zone":"{rng.choice("ÀBC")}"'] + ["1"]) + "}"
    text = " , ".join(record() for _ in range(3000)) + '{"cut'
    source, output = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.mkdir(source)
    write_files(source, [text])
    expected = {}
    for r in records_of(text):
        if r.count(",") >= 8:
            field = r.split(",")[8]
            expected[field] = expected.get(field, 0) + 1
    for size in (5000, 1 << 24):
        split_bytes(size)
        assert dict(J.brace_field_count_files(spark, source, output).collect()) == expected
        lines = [r["value"] for r in spark.read.text(output).collect()]
        assert sorted(lines) == sorted(f"{field}\t{n}" for field, n in expected.items())
        short = spark.read.parquet(output + ".quarantine")
        assert short.count() == len(records_of(text)) - sum(expected.values())
    split_bytes(5000)
    assert read_record_files(spark, source).rdd.getNumPartitions() > 8
