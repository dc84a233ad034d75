"""Find passages of evaluation sets in training documents with an FM-index per shard.

Phrases are windows of consecutive words of the evaluation items; an item of fewer
words is one phrase. The documents are cut into shards of a few megabytes. Each task
indexes its shards one at a time, searches all phrases backwards at once, locates their
occurrences and merges them into spans of words.

Most words of a shard occur in no phrase. A stretch of phrase words shorter than the
shortest phrase cannot hold one, so only longer stretches go into the index, each
closed by a symbol that no phrase has. Nothing that could match is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm.fm_index import FMIndex
from planar.llm.storage import written
from planar.llm.textbatch import SpanHasher, Texts, byte_set, pieces

#: Words are runs of a-z, 0-9 and anything beyond ASCII.
BREAKS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
WINDOW = 10
#: Evaluation items whose phrases are searched together; more are searched block by block.
BLOCK_ITEMS = 20_000

SPANS = "row long, doc_id long, n_words long, starts array<int>, ends array<int>, item_ids array<string>"


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, first and end byte of every word, with A-Z in lower case."""
    texts.data = texts.lowered()
    starts, ends = texts.runs(BREAKS)
    return SpanHasher(texts.data)(starts, ends), texts.row_of(starts), starts, ends


@dataclass
class Phrases:
    """The distinct phrases of a block of items, and the items that hold each."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    first_item: np.ndarray

    @classmethod
    def of(cls, item_ids: list[str], texts: list[str | None], window: int = WINDOW) -> Phrases:
        hashes, row, _, _ = _words(Texts(pa.array(texts, pa.string())))
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        counts = np.bincount(row, minlength=len(texts))
        found: dict[tuple[int, ...], dict[str, None]] = {}
        for item, words in zip(item_ids, np.split(codes + 1, np.cumsum(counts)[:-1])):
            for k in range(max(1, len(words) - window + 1) if len(words) else 0):
                found.setdefault(tuple(words[k:k + window].tolist()), {})[item] = None
        table = np.zeros((len(found), window), dtype=np.int32)
        for i, phrase in enumerate(found):
            table[i, :len(phrase)] = phrase
        holders = [list(items) for items in found.values()]
        return cls(vocabulary, table, np.array([len(p) for p in found], dtype=np.int64),
                   np.array([i for h in holders for i in h], dtype=object), np.cumsum([0] + [len(h) for h in holders]))

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """The code of each word, 0 if no phrase holds it."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _occurrences(codes: np.ndarray, row: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase of every occurrence in one shard."""
    none = np.zeros(0, dtype=np.int64)
    if not len(phrases.codes) or not len(codes):
        return none, none
    # Stretches of phrase words inside one text, and those long enough for a phrase.
    breaks = np.concatenate([[True], (row[1:] != row[:-1]) | (codes[1:] == 0) | (codes[:-1] == 0), [True]])
    edges = np.flatnonzero(breaks)
    lengths = np.diff(edges)
    long = (lengths >= phrases.lengths.min()) & (codes[edges[:-1]] > 0)
    edges, lengths = edges[:-1][long], lengths[long]
    if not len(edges):
        return none, none
    closed = lengths + 1
    ends = np.cumsum(closed)
    places = np.repeat(edges - (ends - closed), closed) + np.arange(ends[-1])
    text = codes[np.minimum(places, len(codes) - 1)]
    text[ends - 1] = 0
    index = FMIndex(text, len(phrases.vocabulary))
    low, high = index.search(phrases.codes, phrases.lengths)
    counts = high - low
    rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return places[index.locate(rows)], np.repeat(np.arange(len(counts)), counts)


def _spans_of(phrases: Phrases, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        n = piece.num_rows
        hashes, row, _, _ = _words(Texts(piece.column("text")))
        word, phrase = _occurrences(phrases.encode(hashes), row, phrases)
        cover = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(cover, word, 1)
        np.add.at(cover, word + phrases.lengths[phrase], -1)
        hit = np.cumsum(cover)[:-1] > 0
        # Spans are runs of hit words, cut where a text ends.
        same = np.concatenate([[False], hit[1:] & hit[:-1] & (row[1:] == row[:-1])])
        starts = np.flatnonzero(hit & ~same)
        ends = np.flatnonzero(hit & ~np.concatenate([same[1:], [False]])) + 1
        counts = np.bincount(row, minlength=n)
        before = np.cumsum(counts) - counts
        span_row = row[starts]
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(span_row, minlength=n))]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array((at - before[span_row]).astype(np.int32))) for at in (starts, ends)]
        items: list[set[str]] = [set() for _ in range(n)]
        pairs = pd.DataFrame({"row": row[word], "phrase": phrase}).drop_duplicates()
        for r, p in pairs.itertuples(index=False):
            items[r].update(phrases.items[phrases.first_item[p]:phrases.first_item[p + 1]])
        yield pa.RecordBatch.from_arrays(
            [piece.column("row"), piece.column("doc_id"), pa.array(counts.astype(np.int64)), *lists,
             pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
            names=["row", "doc_id", "n_words", "starts", "ends", "item_ids"])


def _byte_spans(phrases: Phrases, column: pa.Array) -> pd.DataFrame:
    """Row, start and end byte of every occurrence of a phrase, counted from the start of its text."""
    texts = Texts(column)
    hashes, row, starts, ends = _words(texts)
    word, phrase = _occurrences(phrases.encode(hashes), row, phrases)
    base = texts.starts[row[word]]
    return pd.DataFrame({"row": row[word], "start": starts[word] - base, "end": ends[word + phrases.lengths[phrase] - 1] - base})


def _without_spans(column: pa.Array, spans: pd.DataFrame) -> pa.Array:
    """The texts without the bytes inside any of ``spans``, which may overlap."""
    texts = column.to_pylist()
    for r, own in spans.sort_values(["row", "start"]).groupby("row"):
        content, kept, at = texts[r].encode(), [], 0
        for start, end in zip(own["start"], own["end"]):
            if end > at:
                kept.append(content[at:max(at, start)])
                at = end
        texts[r] = b"".join([*kept, content[at:]]).decode()
    return pa.array(texts, column.type)


def _item_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """Phrases of the items, a bounded number of items at a time."""
    texts = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    ids, held = [], []
    for item, text in texts.toLocalIterator():
        ids.append(item if item is not None else "")
        held.append(text)
        if len(ids) == BLOCK_ITEMS:
            yield Phrases.of(ids, held)
            ids, held = [], []
    yield Phrases.of(ids, held)


def _merge(starts: F.Column, ends: F.Column) -> F.Column:
    """Merge word spans found by different blocks: an array of (start, end) without overlaps."""
    spans = F.array_sort(F.arrays_zip(starts.alias("start"), ends.alias("end")))
    shape = "array<struct<start:int,end:int>>"
    return F.aggregate(spans, F.array().cast(shape), lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))).cast(shape))


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The word spans of every document that repeat a passage of ``benchmark``.

    Returns doc_id, n_words, ``starts`` and ``ends`` (words, end exclusive, ascending and
    apart) and ``item_ids`` (sorted as strings). Null or empty texts have no words; items
    without words have no phrase; a null item id counts as an empty string. Documents and
    items may repeat; one row is returned for each row of ``docs``.
    """
    blocks = [spark.sparkContext.broadcast(phrases) for phrases in _item_blocks(benchmark)]
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if len(blocks) > 1:
        texts = written(spark, texts)  # every block must see the same row numbers
    found = [texts.mapInArrow(lambda batches, shared=shared: _spans_of(shared.value, batches), SPANS) for shared in blocks]
    if len(found) == 1:
        return found[0].drop("row")
    merged = reduce(DataFrame.unionByName, found).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("starts")).alias("starts"),
        F.flatten(F.collect_list("ends")).alias("ends"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    spans = merged.withColumn("spans", _merge(F.col("starts"), F.col("ends")))
    return spans.select("doc_id", "n_words", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"), "item_ids")


def remove_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the found passages cut out of their texts; other rows and columns stay as they are.

    A removed span reaches from the first byte of its first word to the last byte of its
    last word. All blocks of items are searched in the original texts, and each text is
    cut once: a cut made earlier could break a passage or join words to a false one.
    """
    names = docs.columns
    blocks = [spark.sparkContext.broadcast(phrases) for phrases in _item_blocks(benchmark)]

    def replaced(piece: pa.RecordBatch, spans: pd.DataFrame) -> pa.RecordBatch:
        at = piece.schema.get_field_index("text")
        return piece.set_column(at, piece.schema.field(at), _without_spans(piece.column("text"), spans))

    if len(blocks) == 1:
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, "text"):
                yield replaced(piece, _byte_spans(blocks[0].value, piece.column("text")))

        return docs.mapInArrow(cut, docs.schema)

    def locate(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            spans = _byte_spans(shared.value, piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("row").take(pa.array(spans["row"])), pa.array(spans["start"]), pa.array(spans["end"])], names=["row", "start", "end"])

    def cut_found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = piece.column(spans_name).to_pylist()
            spans = pd.DataFrame([(r, s["start"], s["end"]) for r, own in enumerate(found) for s in own or ()], columns=["row", "start", "end"])
            yield replaced(piece.select(names), spans)

    # Longer than any column of the documents, so these names clash with none.
    row_name, spans_name = (max(names, key=len) + end for end in ("_row", "_spans"))
    numbered = written(spark, docs.withColumn(row_name, F.monotonically_increasing_id()))
    texts = numbered.select(F.col(row_name).alias("row"), "text")
    found = reduce(DataFrame.unionByName, (
        texts.mapInArrow(partial(locate, shared=shared), "row long, start long, end long") for shared in blocks))
    spans = written(spark, found.groupBy(F.col("row").alias(row_name)).agg(F.collect_set(F.struct("start", "end")).alias(spans_name)))
    return numbered.join(spans, row_name, "left").mapInArrow(cut_found, docs.schema)
