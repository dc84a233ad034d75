"""Remove long byte strings that occur earlier in the corpus, matched by hash in buckets.

Two places share a string of ``LENGTH`` bytes if their suffixes agree that far. Sorting
every suffix of a corpus would take many times its size, so a difference cover decides
first which suffixes can have a twin. The cover is a set of residues: whatever two places
are compared, some offset below ``PERIOD`` brings both onto sampled positions. So sampled
suffixes are named by their first ``SAMPLE_LENGTH`` bytes, and only places with a sample
whose name occurs twice can start a repeated string. The strings at these few places are
compared by their hashes, one bucket of hashes at a time, and the first holder of each stands.

The corpus lies in shards of a few megabytes, in order of doc_id. A shard sends each name
once, as packed differences of sorted numbers, and gets a bit for each back. Names are 64
bits of hash; among n suffixes with a twin about n * n / 2**65 wrong matches are expected.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm.storage import held_by, written
from planar.llm.textbatch import SpanHasher, Texts, pieces

LENGTH = 100
#: A perfect difference set: every residue of the period is a difference of two of these.
COVER, PERIOD = (0, 1, 6, 15, 22, 26, 45, 55), 57
SAMPLE_LENGTH = LENGTH - PERIOD + 1
#: Bytes of text in a shard, about.
SHARD_BYTES = 4 << 20
#: Names that one bucket holds, about.
BUCKET_NAMES = 3_000_000

_REQUEST = "shard long, first_id long, bucket int, names binary"
_SPANS = "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept_sha256 string"


def _pack(names: np.ndarray) -> bytes:
    """Ascending numbers as compressed differences, the like bytes of all together."""
    steps = np.diff(names, prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


class Shard:
    """The texts of one shard and the places in them that take part."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, content: bytes):
        self.ids, self.sizes = ids, sizes
        self.data = np.frombuffer(content, dtype=np.uint8)
        self.text_ends = np.cumsum(sizes)
        self.hasher = SpanHasher(self.data)

    def _fit(self, places: np.ndarray, length: int) -> np.ndarray:
        """The places whose text goes on for ``length`` bytes."""
        text = np.searchsorted(self.text_ends, places, side="right")
        return places[places + length <= self.text_ends[text]]

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and their names."""
        grid = (np.arange(0, len(self.data), PERIOD)[:, None] + np.array(COVER)).ravel()
        places = self._fit(grid[grid < len(self.data)], SAMPLE_LENGTH)
        return places, self.hasher(places, places + SAMPLE_LENGTH) >> np.uint64(16)

    def candidates(self, twins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places that could start a repeated string, and the names of these strings.

        ``twins`` tells for the distinct sample names in ascending order which occur in other shards too.
        """
        places, names = self.samples()
        _, which, counts = np.unique(names, return_inverse=True, return_counts=True)
        repeated = places[(twins | (counts > 1))[which]]
        cover = np.zeros(len(self.data) + 1, dtype=np.int32)
        np.add.at(cover, np.maximum(repeated - PERIOD + 1, 0), 1)
        np.add.at(cover, repeated + 1, -1)
        starts = self._fit(np.flatnonzero(np.cumsum(cover[:-1]) > 0), LENGTH)
        return starts, self.hasher(starts, starts + LENGTH)

    def spans(self, twins: np.ndarray, earlier: np.ndarray) -> Iterator[tuple]:
        """Per text: id, size, starts and ends of removed runs, and a digest of the bytes that stay."""
        starts, names = self.candidates(twins)
        _, first, which = np.unique(names, return_index=True, return_inverse=True)
        repeats = starts[earlier[which] | (first[which] != np.arange(len(starts)))]
        cover = np.zeros(len(self.data) + 1, dtype=np.int32)
        cover[repeats] += 1
        cover[repeats + LENGTH] -= 1
        removed = np.cumsum(cover[:-1]) > 0
        end = 0
        for doc_id, size in zip(self.ids, self.sizes):
            start, end = end, end + size
            own = removed[start:end]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            yield doc_id, size, edges[::2], edges[1::2], hashlib.sha256(self.data[start:end][~own]).hexdigest()


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts, which come in order of doc_id, into shards."""
    number = TaskContext.get().partitionId() << 32
    for piece in pieces(batches, "text", SHARD_BYTES):
        texts = Texts(piece.column("text"))
        ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([ids[0]], pa.int64()), pa.array([ids[-1]], pa.int64()), pa.array([len(texts.data)]),
            pa.array([ids.astype(np.int64)], pa.list_(pa.int64())), pa.array([np.diff(texts.starts)], pa.list_(pa.int64())),
            pa.array([zstandard.compress(texts.data.tobytes(), 3)], pa.binary()),
        ], names=["shard", "first_id", "last_id", "n_bytes", "ids", "sizes", "content"])
        number += 1


def _loaded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Shard]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, Shard(np.array(row["ids"], dtype=np.int64), np.array(row["sizes"], dtype=np.int64), zstandard.decompress(row["content"]))


def _requests(row: dict, names: np.ndarray, buckets: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Send the distinct ``names`` of a shard to their buckets, which are ranges of equal width."""
    bucket = ((names >> np.uint64(bits - 44)) * np.uint64(buckets)) >> np.uint64(44)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    full = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
    yield pa.RecordBatch.from_arrays([
        pa.array([row["shard"]] * len(full), pa.int64()), pa.array([row["first_id"]] * len(full), pa.int64()), pa.array(full, pa.int32()),
        pa.array([_pack(names[cuts[b]:cuts[b + 1]]) for b in full], pa.binary())], names=["shard", "first_id", "bucket", "names"])


def _answer(requests: DataFrame, find) -> DataFrame:
    """One row (shard, answers) with what ``find`` says of each name, its bits by bucket."""

    def resolve(table: pa.Table) -> pa.Table:
        table = table.sort_by([("first_id", "ascending"), ("shard", "ascending")])
        names = [_unpack(packed) for packed in table.column("names").to_pylist()]
        found = np.split(find(np.concatenate(names)), np.cumsum([len(n) for n in names])[:-1])
        return pa.table({"shard": table.column("shard"), "bucket": table.column("bucket"), "size": pa.array([len(n) for n in names], pa.int32()),
                         "bits": pa.array([np.packbits(f).tobytes() for f in found], pa.binary())})

    answers = requests.groupBy("bucket").applyInArrow(resolve, "shard long, bucket int, size int, bits binary")
    return answers.groupBy("shard").agg(F.collect_list(F.struct("bucket", "size", "bits")).alias("answers"))


def _bits(answers: list[dict] | None) -> np.ndarray:
    """The answers for all names of a shard, in ascending order of the names."""
    ordered = sorted(answers or [], key=lambda a: a["bucket"])
    return np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=a["size"]).astype(bool) for a in ordered)])


def _in_order(shards: DataFrame) -> bool:
    """Whether no two shards hold overlapping ranges of doc_id."""
    last = None
    for first, end in shards.groupBy(F.shiftright("shard", 32)).agg(F.min("first_id"), F.max("last_id")).select(
            "min(first_id)", "max(last_id)").orderBy("min(first_id)").toLocalIterator():
        if last is not None and first <= last:
            return False
        last = end
    return True


def find_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The byte spans of every text that an equal string of ``LENGTH`` bytes precedes.

    A string precedes another in a text of smaller doc_id or further ahead in the same
    text. Returns doc_id, ``n_bytes``, ``starts`` and ``ends`` of the maximal runs of covered
    bytes, and ``kept_sha256``, a digest of the bytes outside them. Texts are judged as
    they are given, in UTF-8; null texts are empty. Rows without an id are left out, as
    they have no place in the order; rows that share an id follow each other in any order.
    """
    rows = docs.select("doc_id", "text").where("doc_id is not null")
    shape = "shard long, first_id long, last_id long, n_bytes long, ids array<long>, sizes array<long>, content binary"
    store = lambda ordered: held_by(spark, ordered.sortWithinPartitions("doc_id").mapInArrow(_store, shape), "shard")
    # Tables are mostly written in order of their ids; only if not, texts are dealt out anew.
    shards, drop = store(rows)
    if not _in_order(shards):
        drop()
        shards, drop = store(rows.repartitionByRange("doc_id"))
    n_bytes = shards.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(1, math.ceil(n_bytes * len(COVER) / PERIOD / BUCKET_NAMES))

    def name_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard in _loaded(batches):
            yield from _requests(row, np.unique(shard.samples()[1]), buckets, 48)

    def name_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard in _loaded(batches):
            yield from _requests(row, np.unique(shard.candidates(_bits(row["twins"]))[1]), buckets, 64)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard in _loaded(batches):
            columns = list(zip(*shard.spans(_bits(row["twins"]), _bits(row["earlier"]))))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "n_bytes", "starts", "ends", "kept_sha256"])

    twins = written(spark, _answer(shards.select("shard", "first_id", "ids", "sizes", "content").mapInArrow(name_samples, _REQUEST),
                                   lambda names: pd.Series(names).duplicated(keep=False).to_numpy()))
    sampled = shards.join(twins.withColumnRenamed("answers", "twins"), "shard", "left")
    earlier = written(spark, _answer(sampled.mapInArrow(name_strings, _REQUEST), lambda names: pd.Series(names).duplicated().to_numpy()))
    spans = written(spark, sampled.join(earlier.withColumnRenamed("answers", "earlier"), "shard", "left").mapInArrow(remove, _SPANS))
    drop()
    return spans
