"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens by a pattern, and each is encoded on its own. The
first tier is a minimal perfect hash over the vocabulary: it names the one entry a
pre-token could be, so a pre-token that is a vocabulary entry as a whole costs one
probe and one comparison. The second tier takes the rest: the bytes form a linked list
and a heap hands out the neighbouring pair of lowest rank until none can merge.

No pre-token starts before a gap and ends after it, so a text is first cut before each
gap. Most of these chunks are repeated words: a batch is encoded by its distinct chunks,
and results of the second tier are kept for the next batches up to a fixed number.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from planar.llm.textbatch import pieces

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
#: White space with the word after it, or what white space is left at the end.
CHUNKS = regex.compile(r"\s*+\S++|\s++")
#: Encoded pre-tokens that a worker remembers at most.
REMEMBERED = 500_000
#: Keys per bucket of the perfect hash, on average.
BUCKET_KEYS = 4


def load_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Vocabulary entries by id, read from lines of ``base64 rank`` on any file system Spark reads."""
    lines = [line.split() for (line,) in spark.read.text(path).collect() if line.strip()]
    entries: list[bytes] = [b""] * (1 + max(int(rank) for _, rank in lines))
    for token, rank in lines:
        entries[int(rank)] = base64.b64decode(token)
    return entries


def _slots(hashes: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    """The slot of each key, given its bucket's displacement."""
    mixed = (hashes ^ (shift * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash of byte strings: as many slots as keys, one probe for each lookup.

    Keys fall into small buckets. From the fullest bucket on, each gets the first
    displacement that sends all of its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.keys, size = keys, len(keys)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
        self.shifts = np.zeros(max(1, size // BUCKET_KEYS), dtype=np.uint64)
        self.key_at = np.full(size, -1, dtype=np.int64)
        bucket = (hashes % np.uint64(len(self.shifts))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        counts = np.bincount(bucket, minlength=len(self.shifts))
        first = np.cumsum(counts) - counts
        for b in np.argsort(-counts, kind="stable"):
            members = order[first[b]:first[b] + counts[b]]
            tried = 0
            while len(members):
                shifts = np.arange(tried, tried + 64, dtype=np.uint64)
                slots = _slots(hashes[members][None, :], shifts[:, None], size)
                free = (self.key_at[slots] < 0).all(axis=1)
                apart = (np.diff(np.sort(slots, axis=1), axis=1) > 0).all(axis=1)
                if (good := free & apart).any():
                    at = int(np.argmax(good))
                    self.shifts[b] = shifts[at]
                    self.key_at[slots[at]] = members
                    break
                tried += 64

    def find(self, tokens: list[bytes]) -> list[int]:
        """The index of each token among the keys, or -1."""
        if not self.keys:
            return [-1] * len(tokens)
        hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in tokens], dtype=np.uint64)
        shift = self.shifts[(hashes % np.uint64(len(self.shifts))).astype(np.int64)]
        found = self.key_at[_slots(hashes, shift, len(self.keys))].tolist()
        keys = self.keys
        return [i if keys[i] == t else -1 for i, t in zip(found, tokens)]


def merge_bytes(token: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token by merging its neighbouring parts, the lowest rank and leftmost first."""
    parts: list[bytes | None] = [token[i:i + 1] for i in range(len(token))]
    after = list(range(1, len(token) + 1))
    before = list(range(-1, len(token) - 1))
    end = len(token)
    heap = [(rank, i) for i in range(end - 1) if (rank := ranks.get(token[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        rank, left = heapq.heappop(heap)
        part = parts[left]
        right = after[left]
        if part is None or right == end or ranks.get(merged := part + parts[right]) != rank:
            continue  # one of the two parts has changed since
        parts[left], parts[right] = merged, None
        after[left] = follows = after[right]
        if follows != end:
            before[follows] = left
            if (rank := ranks.get(merged + parts[follows])) is not None:
                heapq.heappush(heap, (rank, left))
        if (leads := before[left]) >= 0 and (rank := ranks.get(parts[leads] + merged)) is not None:
            heapq.heappush(heap, (rank, leads))
    return [ranks[p] for p in parts if p is not None]


def _gather(values: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[first:first + length]``."""
    ends = np.cumsum(lengths)
    return values[np.repeat(first - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Codec:
    """Encodes and decodes texts with one vocabulary; built once and broadcast to the workers."""

    def __init__(self, entries: list[bytes], pattern: str = SPLIT_PATTERN):
        self.table = PerfectHash(entries)
        self.ranks = {entry: i for i, entry in enumerate(entries)}
        self.pattern = regex.compile(pattern)
        self.remembered: dict[bytes, list[int]] = {}
        self.bytes = np.frombuffer(b"".join(entries), dtype=np.uint8)
        self.lengths = np.array([len(e) for e in entries], dtype=np.int64)
        self.first = np.cumsum(self.lengths) - self.lengths

    def __getstate__(self) -> dict:
        return self.__dict__ | {"remembered": {}}

    def _encode_token(self, token: bytes) -> list[int]:
        ids = self.remembered.get(token)
        if ids is None:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            ids = self.remembered[token] = merge_bytes(token, self.ranks)
        return ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        split = [CHUNKS.findall(t) if t else [] for t in texts]
        chunks: dict[str, int] = {}
        codes = np.array([chunks.setdefault(c, len(chunks)) for s in split for c in s], dtype=np.int64)
        parts = [self.pattern.findall(c) for c in chunks]
        tokens = [t.encode() for p in parts for t in p]
        encoded = [[i] if i >= 0 else self._encode_token(t) for i, t in zip(self.table.find(tokens), tokens)]
        flat = np.array([i for e in encoded for i in e], dtype=np.uint32)
        token_ends = np.cumsum([0] + [len(e) for e in encoded])
        first = token_ends[np.cumsum([0] + [len(p) for p in parts])]
        per_chunk = np.diff(first)[codes]
        ids = _gather(flat, first[codes], per_chunk)
        ends = np.concatenate([[0], np.cumsum(per_chunk)])[np.cumsum([0] + [len(s) for s in split])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return _gather(self.bytes, self.first[ids], self.lengths[ids]).tobytes()


def ranks_path(folder: str | None = None) -> str:
    """The default rank file inside ``folder`` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)


def encode_documents(spark: SparkSession, docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and ``token_ids`` of every text; a null or empty text has no ids.

    ``ranks`` is the path of a rank file. Rows are encoded where they are read, whatever
    other columns ``docs`` has, and repeated rows are encoded each.
    """
    shared = spark.sparkContext.broadcast(Codec(load_ranks(spark, ranks or ranks_path())))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for piece in pieces(batches, "text"):
            ids, counts = codec.encode(piece.column("text").to_pylist())
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), lists], names=["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>")


def decode_documents(spark: SparkSession, encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and ``content``, the bytes that each row's ``token_ids`` stand for; null counts as none."""
    shared = spark.sparkContext.broadcast(Codec(load_ranks(spark, ranks or ranks_path())))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            content = [codec.decode(np.asarray(ids or [], dtype=np.int64)) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(content, pa.binary())], names=["doc_id", "content"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, content binary")


def round_trip_digests(spark: SparkSession, docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document, its number of ids, a digest of the ids and a digest of their decoded bytes.

    Encodes and decodes in one pass, so neither ids nor bytes leave the task.
    """
    shared = spark.sparkContext.broadcast(Codec(load_ranks(spark, ranks or ranks_path())))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for piece in pieces(batches, "text"):
            ids, counts = codec.encode(piece.column("text").to_pylist())
            own = np.split(ids, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.array(counts),
                pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in own]),
                pa.array([hashlib.sha256(codec.decode(i)).hexdigest() for i in own]),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
