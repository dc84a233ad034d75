"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document is the set of its word shingles. Each of a number of random permutations
gives two signature values, the smallest and the largest shingle under it, so that a
signature takes half as many hash evaluations as it has values. Documents that agree on
all values of some band are candidates.

Documents with equal sets count as one from then on. Candidates are gathered into
clusters over shared bands, and the sets of a cluster meet in one task, which compares
them exactly and returns only which members hang together. A large cluster first meets
in parts; most near copies are then known to hang together and need no further look.
Only sets that share a band with another group go on, into cells by set size and by hash.
So no candidate is skipped, and no task or table holds all pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm.components import connect
from planar.llm.storage import written
from planar.llm.textbatch import SPACES, SpanHasher, Texts, mix, pieces, window_hashes

#: 28 bands of 6 values miss a pair of similarity 0.85 once in 500,000 times, one of 0.8 once in 5,000.
BANDS, BAND_VALUES = 28, 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Shingles of all sets that one task compares, about.
CELL_SHINGLES = 1_000_000
#: Entries of a block of the table of sets and shingles.
BLOCK_VALUES = 4_000_000

_SEEDS = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(2, -1)


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, text by text, and the size of each set.

    Words are runs of anything but white space, with A-Z in lower case. A text of fewer
    words has one shingle of all of them; a text without words has none.
    """
    texts = Texts(column)
    texts.data = texts.lowered()
    starts, ends = texts.runs(SPACES)
    row = texts.row_of(starts)
    hashes = SpanHasher(texts.data)(starts, ends)
    shingles = window_hashes(hashes, words)
    own = np.flatnonzero(row[:len(shingles)] == row[words - 1:]) if len(shingles) else np.zeros(0, np.int64)
    shingles, row_of = shingles[own], row[own]
    counts = np.bincount(row, minlength=len(texts))
    first = np.cumsum(counts) - counts
    for length in range(1, words):
        short = np.flatnonzero(counts == length)
        if len(short):
            whole = mix(np.uint64(length) + sum(hashes[first[short] + k] * np.uint64(2 * k + 3) for k in range(length)))
            shingles, row_of = np.concatenate([shingles, whole]), np.concatenate([row_of, short])
    order = np.argsort(row_of, kind="stable")
    shingles, row_of = shingles[order], row_of[order]
    new = ~pd.Series(mix(shingles + row_of.astype(np.uint64))).duplicated().to_numpy()
    return shingles[new], np.bincount(row_of[new], minlength=len(texts))


def band_keys(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One key for each band of each non-empty set, from minima and maxima under the permutations."""
    first = (np.cumsum(sizes) - sizes)[sizes > 0]
    values = np.empty((2 * PERMUTATIONS, len(first)), dtype=np.uint64)
    for k in range(PERMUTATIONS if len(first) else 0):
        permuted = (shingles ^ _SEEDS[0, k]) * (_SEEDS[1, k] | np.uint64(1))
        np.minimum.reduceat(permuted, first, out=values[2 * k])
        np.maximum.reduceat(permuted, first, out=values[2 * k + 1])
    keys = np.zeros((len(first), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        # Values of far-apart permutations share a band; a pair of minimum and maximum is less independent.
        for k in range(BAND_VALUES):
            keys[:, band] = mix(keys[:, band] + values[band + k * BANDS])
        keys[:, band] += np.uint64(band)
    return keys


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shingles, sizes = shingle_sets(piece.column("text"), words)
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
            other = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ _SEEDS[0, 0]))])
            ends = np.cumsum(sizes)
            keys = np.zeros((len(sizes), BANDS), dtype=np.uint64)
            keys[sizes > 0] = band_keys(shingles, sizes)
            bands = pa.ListArray.from_arrays(
                pa.array((np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])).astype(np.int32)),
                pa.array(keys[sizes > 0].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array((total[ends] - total[ends - sizes]).view(np.int64)),
                 pa.array((other[ends] - other[ends - sizes]).view(np.int64)), bands],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _parts(clusters: DataFrame) -> DataFrame:
    """``node`` and ``meeting``: each cluster meets as a whole or, if it is large, in parts dealt by hash."""
    totals = clusters.groupBy("label").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).alias("parts"))
    return clusters.join(totals, "label").select("node", F.xxhash64("label", F.pmod(F.xxhash64("node"), "parts")).alias("meeting"))


def _cells(spark: SparkSession, clusters: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``meeting``, so that every two sets of a cluster meet that could still be joined.

    ``clusters`` has node, label, ``component`` (what is known to hang together) and n_shingles.
    Sets more than one size class apart are too different in size to be linked. The largest
    component of a cluster needs no comparison with itself: its sets only meet the others,
    so a large group of near copies is read once for each cell of what lies around it.
    """
    step = -math.log(percent / 100) * 1.0001
    sums = clusters.groupBy("label", "component").agg(F.sum("n_shingles").alias("total"))
    largest = sums.groupBy("label").agg(F.max_by("component", F.struct("total", "component")).alias("largest"))
    placed = written(spark, clusters.join(largest, "label").select(
        "node", "label", "n_shingles", F.floor(F.log("n_shingles") / step).alias("class"), (F.col("component") != F.col("largest")).alias("other")))
    splits = placed.groupBy("label", "class", "other").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("parts"))
    here = placed.join(splits, ["label", "class", "other"]).select(
        "node", "label", "class", "other", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"))
    one, two = (splits.select("label", *(F.col(c).alias(f"{c}_{side}") for c in ("class", "other", "parts"))) for side in (1, 2))
    same_class = F.col("class_1") == F.col("class_2")
    pairs = one.join(two, "label").where(
        (F.col("other_1") | F.col("other_2"))
        & ((same_class & (F.col("other_1") <= F.col("other_2"))) | (F.col("class_1") + 1 == F.col("class_2"))))
    itself = same_class & (F.col("other_1") == F.col("other_2"))

    def sent(pairs: DataFrame, own: int, to: int) -> DataFrame:
        """Sets of side ``own`` of each pair, once for every part of side ``to``."""
        pairs = pairs.withColumns({"class": F.col(f"class_{own}"), "other": F.col(f"other_{own}")})
        return here.join(pairs, ["label", "class", "other"]).select(
            "node", "label", "class_1", "other_1", "class_2", "other_2", F.col("part").alias(f"part_{own}"),
            F.explode(F.sequence(F.lit(0), F.col(f"parts_{to}") - 1)).alias(f"part_{to}"))

    every = sent(pairs, 1, 2).unionByName(sent(pairs.where(~itself), 2, 1))
    ends = [F.when(itself, f("part_1", "part_2")).otherwise(F.col(c)) for f, c in ((F.least, "part_1"), (F.greatest, "part_2"))]
    return every.select("node", F.xxhash64("label", "class_1", "other_1", "class_2", "other_2", *ends).alias("meeting"))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it hangs together with, over links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    labels = np.arange(len(sets))
    owner = np.repeat(labels, sizes)
    codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    shared = counts[codes] > 1
    column = (np.cumsum(counts > 1) - 1)[codes[shared]]
    owner, width = owner[shared], int((counts > 1).sum())
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    # Blocks of both tables stay at some tens of megabytes, however many sets there are.
    rows, columns = max(1, min(512, BLOCK_VALUES // len(sets))), max(1, BLOCK_VALUES // len(sets))
    for start in range(0, len(sets), rows):
        end = min(start + rows, len(sets))
        common = np.zeros((end - start, len(sets)), dtype=np.float32)
        for low in range(0, width, columns):
            a, b = np.searchsorted(column, [low, low + columns])
            block = np.zeros((len(sets), min(columns, width - low)), dtype=np.float32)
            block[owner[a:b], column[a:b] - low] = 1
            if block[start:end].any():
                common += block[start:end] @ block.T
        union = sizes[start:end, None] + sizes[None, :] - common
        linked = 100 * common >= percent * union
        for i in range(end - start):
            joined = np.unique(labels[linked[i]])
            if len(joined) > 1:
                merged = np.zeros(len(sets), dtype=bool)
                merged[joined] = True
                labels[merged[labels]] = joined[0]
    return labels


def _links(docs: DataFrame, meetings: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare all sets of each meeting; returns ``node`` and ``group_key``, equal for those that hang together."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shingles, sizes = shingle_sets(piece.column("text"), words)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(shingles.view(np.int64)))], names=["node", "shingles"])

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values = table.column("shingles").combine_chunks()
        flat = values.flatten().to_numpy()
        found = link_sets(np.split(flat, np.cumsum(values.value_lengths().to_numpy())[:-1]), percent)
        nodes = table.column("node").to_numpy()
        roots = nodes[found]
        linked = np.bincount(found, minlength=len(found))[found] > 1
        return pa.table({"node": nodes[linked], "root": roots[linked], "meeting": np.full(linked.sum(), key[0].as_py())})

    candidates = docs.select("doc_id", "text").join(meetings.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    loaded = candidates.mapInArrow(load, "node long, shingles array<long>")
    found = loaded.join(meetings, "node").groupBy("meeting").applyInArrow(compare, "node long, root long, meeting long")
    return found.select("node", F.xxhash64("meeting", "root").alias("group_key"))


def _link_clusters(spark: SparkSession, docs: DataFrame, members: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """All links within ``clusters`` (node, label, n_shingles), as ``node`` and ``group_key``.

    Small clusters are compared as a whole. The parts of a large one are joined through one
    set of each group found in them. What then still shares a band (``members``) with
    another group is compared with all that it could be linked to.
    """
    links = written(spark, _links(docs, _parts(clusters), words, percent))
    sizes = clusters.groupBy("label").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > CELL_SHINGLES)
    large = written(spark, clusters.join(sizes.select("label"), "label"))
    if large.isEmpty():
        return links

    def grouped() -> DataFrame:
        known = connect(spark, links).select("node", F.col("label").alias("component"))
        return written(spark, large.join(known, "node", "left").withColumn("component", F.coalesce("component", "node")))

    heads = grouped().where(F.col("node") == F.col("component"))
    links = links.unionByName(written(spark, _links(docs, _parts(heads), words, percent)))
    groups = grouped()
    banded = members.join(groups.select("node", "component"), "node")
    mixed = banded.groupBy("group_key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsure = members.join(mixed.select("group_key"), "group_key").select("node").distinct()
    cells = written(spark, _cells(spark, groups.join(unsure, "node"), percent))
    return links.unionByName(written(spark, _links(docs, cells, words, percent)))


def find_near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that hang together over links of at least ``percent`` Jaccard similarity.

    Returns doc_id, ``n_shingles``, ``component_id`` (the smallest doc_id of the group) and
    ``kept`` (true for that document). Null texts and texts without words are linked with
    nothing. Ids are expected to be unique; of rows that share one, the group is the same.
    """
    signed = written(spark, _signatures(docs, words))
    same = ["set_a", "set_b", "n_shingles"]
    sets = written(spark, signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    members = sets.select("node", F.explode("bands").alias("group_key"))
    shared = members.groupBy("group_key").agg(F.count("*").alias("n")).where("n > 1").select("group_key")
    members = written(spark, members.join(shared, "group_key"))
    clusters = written(spark, connect(spark, members).join(sets.select("node", "n_shingles"), "node"))
    groups = connect(spark, _link_clusters(spark, docs, members, clusters, words, percent))
    classes = sets.join(groups, "node", "left").select(*same, F.coalesce("label", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.drop("bands").join(classes, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
