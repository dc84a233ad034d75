"""Language identification by Bayesian fusion of text, markup, address and host.

A text's likelihood under each language comes from its byte trigrams. Three kinds of
evidence from outside the text join it: the language that the page declares, the suffix
of its address, and its host. How far each of them can be trusted is learned from the
corpus itself: expected counts of each language, from the text alone, are summed by
declared language, suffix and host. Hosts lean on their suffix and suffixes on all
rows, the more the fewer rows they have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm.storage import written
from planar.llm.textbatch import Texts, byte_set, pieces

#: Trigrams are counted in this many buckets.
BUCKETS = 1 << 15
#: Neighbouring trigrams repeat much of the same evidence, so each counts for a part.
TRIGRAM_WEIGHT = 0.25
#: Labelled rows of each language that train the trigram model, about.
MAX_LABELLED = 2_000
#: Rows that a prior counts for, at each level of the hierarchy.
PRIOR_ROWS = 20.0
#: Share of rows whose declaration says nothing about their language.
DECLARED_NOISE = 0.05
#: A language needs this posterior for its text to be kept.
MIN_CONFIDENCE = 0.5

_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every trigram that holds a letter at its middle."""
    data = texts.lowered()
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = np.where((data >= 0x61) & (data <= 0x7A) | (data >= 0x80), data, 0x20).astype(np.uint32)
    code = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    row = np.repeat(np.arange(len(texts)), np.diff(texts.starts))
    own = np.flatnonzero((wide[1:-1] != 0x20) & (row[:-2] == row[2:]))
    return ((code[own] * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64), row[own]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        buckets, row = _trigrams(Texts(piece.column("text")))
        languages, which = np.unique(np.array(piece.column("label").to_pylist(), dtype=object), return_inverse=True)
        counts = np.bincount(which[row] * BUCKETS + buckets, minlength=len(languages) * BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages[found // BUCKETS], pa.string()), pa.array(found % BUCKETS), pa.array(counts[found])],
            names=["label", "bucket", "n"])


def _tag(value: Column) -> Column:
    """The language of a tag such as "en-GB" in small letters, or an empty string."""
    return F.lower(F.regexp_extract(F.coalesce(value, F.lit("")), r"^\s*([A-Za-z]+)", 1))


def train(docs: DataFrame, label: str) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram bucket under each.

    Every language that labels a text of the table is known, however rare. The model is
    fitted on all texts of a language or, if they are more than ``MAX_LABELLED``, on about
    so many, chosen by a hash of their ids. Without any labelled text the only language
    is "und".
    """
    labelled = docs.where(F.col("text").isNotNull()).select("doc_id", "text", _tag(F.col(label)).alias("label")).where("label != ''")
    rows = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    languages = sorted(rows)
    if not languages:
        return ["und"], np.zeros((BUCKETS, 1))
    share = F.create_map(*(F.lit(v) for name in languages for v in (name, min(1.0, MAX_LABELLED / rows[name]))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.element_at(share, F.col("label")) * (1 << 40)
    counts = labelled.where(F.coalesce(drawn, F.lit(True))).select("text", "label").mapInArrow(
        _count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((BUCKETS, len(languages)), 0.1)
    table[counts["bucket"], np.searchsorted(languages, counts["label"].to_numpy(dtype=str))] += counts["n"]
    return languages, np.log(table / table.sum(axis=0))


def _posterior(scores: list[Column]) -> list[Column]:
    """Probabilities in proportion to the exponentials of ``scores``."""
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    powers = [F.exp(s - top) for s in scores]
    return [p / sum(powers[1:], powers[0]) for p in powers]


def identify(spark: SparkSession, docs: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """The most likely language of every row and its posterior.

    ``docs`` has doc_id, text, ``declared`` (a language tag or null), ``suffix`` and
    ``host``. Null evidence says nothing. Returns doc_id, ``language``, ``confidence``,
    ``text_language`` (from the text alone) and ``kept``: the text has letters and the
    posterior is at least ``MIN_CONFIDENCE``. A text without letters gets the language its
    other evidence suggests and is not kept. Repeated rows each count.
    """
    shared = spark.sparkContext.broadcast(model)
    ids = range(len(languages))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for piece in pieces(batches, "text", 2 << 20):
            texts = Texts(piece.column("text"))
            buckets, row = _trigrams(texts)
            letters = texts.sum_by_text(_LETTERS[texts.data])
            rest = [name for name in piece.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays(
                [piece.column(name) for name in rest] + [pa.array(letters)]
                + [pa.array(np.bincount(row, weights=table[buckets, i], minlength=piece.num_rows).astype(float)) for i in ids],
                names=rest + ["letters"] + [f"t{i}" for i in ids])

    tag = _tag(F.col("declared"))
    rows = docs.select("doc_id", "text", F.when(tag.isin(languages), tag).alias("declared"), "suffix", "host")
    shape = "doc_id long, declared string, suffix string, host string, letters long, " + ", ".join(f"t{i} double" for i in ids)
    scored = written(spark, rows.mapInArrow(score, shape))

    alone = _posterior([TRIGRAM_WEIGHT * F.col(f"t{i}") for i in ids])
    expected = scored.withColumns({f"p{i}": p for i, p in enumerate(alone)})
    sums = [F.sum(f"p{i}").alias(f"n{i}") for i in ids]
    hosts = written(spark, expected.where("letters > 0").groupBy("declared", "suffix", "host").agg(*sums))

    total = hosts.agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in ids)).first()
    counts = np.array([total[i] or 0.0 for i in ids]) + 1
    overall = counts / counts.sum()

    def level(key: str) -> DataFrame:
        return hosts.where(F.col(key).isNotNull()).groupBy(key).agg(*(F.sum(f"n{i}").alias(f"{key}_n{i}") for i in ids))

    def leaning(prefix: str, priors: list[Column]) -> list[Column]:
        known = [F.coalesce(F.col(f"{prefix}_n{i}"), F.lit(0.0)) for i in ids]
        return [(n + PRIOR_ROWS * p) / (sum(known[1:], known[0]) + PRIOR_ROWS) for n, p in zip(known, priors)]

    declared = {r["declared"]: np.array([r[f"declared_n{i}"] for i in ids]) + 1 for r in level("declared").collect()}
    trust = lambda i: F.coalesce(*(F.when(F.col("declared") == name, F.lit(float(np.log(
        DECLARED_NOISE / len(languages) + (1 - DECLARED_NOISE) * n[i] / counts[i])))) for name, n in declared.items()), F.lit(0.0))

    suffix_prior = leaning("suffix", [F.lit(float(p)) for p in overall])
    host_prior = leaning("host", suffix_prior)
    joined = expected.join(level("suffix"), "suffix", "left").join(level("host"), "host", "left")
    final = _posterior([TRIGRAM_WEIGHT * F.col(f"t{i}") + F.log(host_prior[i]) + trust(i) for i in ids])
    best = lambda ps: F.array_max(F.array(*(F.struct(p.alias("p"), F.lit(name).alias("name")) for p, name in zip(ps, languages))))
    return joined.withColumns({"own": best([F.col(f"p{i}") for i in ids]), "all": best(final)}).select(
        "doc_id", F.col("all.name").alias("language"), F.col("all.p").alias("confidence"), F.col("own.name").alias("text_language"),
        ((F.col("letters") > 0) & (F.col("all.p") >= MIN_CONFIDENCE)).alias("kept"))

