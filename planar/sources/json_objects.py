"""Typed rows from exported text files under real JSON rules, however long the files are.

A file is scanned from its start. Where a ``{`` begins a complete JSON object, that object
is a record and the scan goes on behind it; everything else is skipped. Whether a brace
counts thus depends on what came before: it may stand in a string or in an outer object.

Files are cut into chunks of lines that are scanned at the same time, each as if its start
lay outside all records. A chunk reads on into the next one to complete its last record. Where
a record of an earlier chunk turns out to reach into a chunk, or a record is longer than
what could be read, those chunks alone are scanned again from the right place and with more
text. The first chunk of a file is right at once and rights the next, so this ends; in
practice one or two repeats do.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planar.session import stored

CHUNK_LINES = 4096
#: Lines of the next chunk that every chunk can read at once.
AHEAD_LINES = 128
#: An error this close to the end of the text may be due to the cut, as in ``tru`` or ``\\u00``.
CUT_CHARS = 12
LONG = 1 << 63


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Very long integers are no 64-bit numbers in any case and cost a lot to read exactly.
_DECODER = json.JSONDecoder(parse_constant=_no_constant, parse_int=lambda digits: int(digits) if len(digits) < 40 else float(digits))


def scan(text: str, own: int, more: bool) -> tuple[list[tuple[int, dict]], bool]:
    """End and members of every record that starts within the first ``own`` characters.

    The second value tells whether a record may go on behind ``text``; it can only do so
    if the file has ``more``.
    """
    found, at = [], text.find("{")
    while 0 <= at < own:
        try:
            members, end = _DECODER.raw_decode(text, at)
            found.append((end, members))
        except json.JSONDecodeError as error:
            if more and (error.msg.startswith("Unterminated string") or error.pos > len(text) - CUT_CHARS):
                return found, True
            end = at + 1
        except (ValueError, RecursionError):
            end = at + 1
        at = text.find("{", end)
    return found, False


def _typed(value: object, kind: str) -> object:
    if kind == "string":
        # Half of a surrogate pair, which an escape can name, is no text on its own.
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(value, str) else None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    if kind == "double":
        return float(value)
    return value if isinstance(value, int) and -LONG <= value < LONG else None


def _scanned(chunks: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Per chunk (path, chunk, start, skip, text, ahead, more, reach): its records, the end of the last one, and whether it needs more text."""
    record = "struct<end_offset: bigint, " + ", ".join(f"`{name}`: {kind}" for name, kind in columns.items()) + ">"
    kinds = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
    record_type = pa.struct([("end_offset", pa.int64()), *((name, kinds[kind]) for name, kind in columns.items())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            text = row["text"].encode()[row["skip"] - row["start"]:].decode()
            found, cut = scan(text + (row["ahead"] or ""), len(text), row["more"])
            whole, records, offset, at = text + (row["ahead"] or ""), [], row["skip"], 0
            for end, members in found:
                offset, at = offset + len(whole[at:end].encode()), end
                records.append({"end_offset": offset} | {name: _typed(members.get(name), kind) for name, kind in columns.items()})
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["path"]]), pa.array([row["chunk"]]), pa.array([row["start"]]), pa.array([row["skip"]]), pa.array([row["reach"]], pa.int32()),
                 pa.array([cut]), pa.array([offset]), pa.array([records], pa.list_(record_type))],
                names=["path", "chunk", "start", "skip", "reach", "cut", "end", "records"])

    return chunks.select("path", "chunk", "start", "skip", "text", "ahead", "more", "reach").mapInArrow(
        work, f"path string, chunk bigint, start bigint, skip bigint, reach int, cut boolean, end bigint, records array<{record}>")


def _joined(lines: str) -> F.Column:
    return F.concat_ws("", F.transform(F.array_sort(lines), lambda s: F.concat(s["line"], F.lit("\n"))))


def _chunks(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """path, chunk, its text, the first lines of the next chunk, the byte it starts at and the last chunk of the file."""
    chunk = F.call_function("div", F.col("line_no"), F.lit(chunk_lines).cast("bigint"))
    numbered = lines.select("path", "line_no", "line", chunk.alias("own"))
    also_before = F.when(F.col("line_no") % chunk_lines < AHEAD_LINES, F.array(F.col("own"), F.col("own") - 1)).otherwise(F.array("own"))
    line = F.struct("line_no", "line")
    texts = numbered.withColumn("chunk", F.explode(also_before)).groupBy("path", "chunk").agg(
        F.collect_list(F.when(F.col("chunk") == F.col("own"), line)).alias("own"), F.collect_list(F.when(F.col("chunk") != F.col("own"), line)).alias("next"))
    in_file = Window.partitionBy("path")
    sizes = numbered.groupBy("path", F.col("own").alias("chunk")).agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
    places = sizes.select(
        "path", "chunk", F.max("chunk").over(in_file).alias("last"),
        (F.sum("bytes").over(in_file.orderBy("chunk")) - F.col("bytes")).alias("start"))
    return texts.join(places, ["path", "chunk"]).select("path", "chunk", _joined("own").alias("text"), _joined("next").alias("ahead"), "start", "last")


def _with_more(chunks: DataFrame, again: DataFrame) -> DataFrame:
    """The chunks to scan again, each with the whole text of the next ``reach`` ones."""
    wanted = again.select("path", F.col("chunk").alias("by"), F.explode(F.expr("sequence(chunk + 1, chunk + reach)")).alias("chunk"))
    ahead = wanted.join(chunks.select("path", "chunk", "text"), ["path", "chunk"]).groupBy("path", F.col("by").alias("chunk")).agg(
        F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("parts"))
    joined = F.concat_ws("", F.transform("parts", lambda p: p["text"]))
    return chunks.drop("ahead").join(again, ["path", "chunk"]).join(ahead, ["path", "chunk"], "left").withColumns(
        {"ahead": joined, "more": F.col("chunk") + F.col("reach") < F.col("last")})


def read_json_objects(spark: SparkSession, lines: DataFrame, columns: dict[str, str], chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """path, end_offset and ``columns`` for every JSON object in the files of ``lines`` (path, line_no, line).

    ``end_offset`` counts the UTF-8 bytes up to and including the object's last brace.
    ``columns`` gives the type of each top-level member that is wanted: string, bigint
    (numbers without point or exponent that fit) or double (any number). Members that are
    missing, null or of another type are null; of repeated members the last counts.
    Objects nested too deep for the reader, some thousand levels, are skipped.
    """
    chunks = stored(spark, _chunks(lines, chunk_lines), "json-chunks")
    first = chunks.withColumns({"skip": F.col("start"), "more": F.col("chunk") < F.col("last"), "reach": F.lit(0)})
    done = stored(spark, _scanned(first, columns), "json-records")
    before = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        # A chunk goes on where the last record from before it ends, or has nothing to add if that is behind it.
        due = F.greatest("start", F.max("end").over(before))
        wrong = done.select("path", "chunk", "cut", "reach", F.col("skip").alias("was"), due.alias("skip")).where("cut or was <> skip")
        again = stored(spark, wrong.select("path", "chunk", "skip", F.when(F.col("cut"), F.greatest(F.lit(1), 2 * F.col("reach"))).otherwise(F.greatest(F.lit(1), "reach")).cast("int").alias("reach")), "json-again")
        if again.isEmpty():
            return done.select("path", F.explode("records").alias("r")).select("path", "r.*")
        done = stored(spark, done.join(again, ["path", "chunk"], "left_anti").unionByName(_scanned(_with_more(chunks, again), columns)), "json-records")
