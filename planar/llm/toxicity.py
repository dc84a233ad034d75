"""Toxicity scores from a learned lexicon that forgives misspellings.

The lexicon holds the words that set labelled toxic texts apart. Every word of a text
runs through the automaton of the lexicon, which also accepts words one edit away. A hit
counts by how telling its term is. The text around it decides whether it is used or
mentioned: with quotation marks on both sides nearby, it counts apart. A logistic model
turns the counts into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm.fuzzy_lexicon import FuzzyLexicon
from planar.llm.logistic import bounded_sample, fit
from planar.llm.textbatch import pieces

#: Terms in the lexicon, at most; the most telling ones are taken.
MAX_TERMS = 400
#: Toxic texts that a term must occur in.
MIN_TEXTS = 5
#: Least ratio between a term's shares of toxic and harmless texts.
MIN_RATIO = 6.0
#: Characters on either side of a hit that are searched for quotation marks.
CONTEXT = 40
WORDS = r"[^\p{L}]+"

_QUOTES = np.array([ord(c) for c in "\"“”„«»‹›"])
_FEATURES = ("used", "misspelled", "quoted", "share", "distinct")


@dataclass
class ToxicityModel:
    """A lexicon with the weight of each term, and the weights of the features."""

    lexicon: FuzzyLexicon
    term_weights: np.ndarray
    weights: np.ndarray


def _features(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """One row of features for each text."""
    lowered = [(t or "").lower() for t in texts]
    lengths = np.array([len(t) for t in lowered], dtype=np.int64)
    # A space after each text keeps its last word apart from the next text's first.
    points = np.frombuffer((" ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    bounds = np.concatenate([[0], np.cumsum(lengths + 1)])
    alphabet = model.lexicon.alphabet()
    codes = alphabet[np.minimum(points, len(alphabet) - 1)]
    letter = _is_letter(points)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letter, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    term, errors = model.lexicon.find(codes, starts, ends)
    row = np.searchsorted(bounds, starts, side="right") - 1
    words = np.bincount(row, minlength=len(texts))

    hit = np.flatnonzero(term >= 0)
    quotes = np.concatenate([[0], np.cumsum(np.isin(points, _QUOTES))])
    before = quotes[starts[hit]] - quotes[np.maximum(starts[hit] - CONTEXT, bounds[row[hit]])]
    after = quotes[np.minimum(ends[hit] + CONTEXT, bounds[row[hit] + 1])] - quotes[ends[hit]]
    quoted = (before > 0) & (after > 0)
    weight = model.term_weights[term[hit]]
    total = lambda mask: np.bincount(row[hit][mask], weights=weight[mask], minlength=len(texts))
    used = total((errors[hit] == 0) & ~quoted)
    misspelled = total((errors[hit] > 0) & ~quoted)
    pairs = np.unique(row[hit] * (len(model.term_weights) + 1) + term[hit])
    distinct = np.bincount(pairs // (len(model.term_weights) + 1), minlength=len(texts))
    return np.column_stack([np.log1p(used), np.log1p(misspelled), np.log1p(total(quoted)),
                            np.log1p(100 * (used + misspelled) / np.maximum(words, 1)), np.log1p(distinct)])


def _is_letter(points: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter, close enough for words: beyond ASCII all but common marks are."""
    ascii_letter = (points >= 0x61) & (points <= 0x7A)
    beyond = (points >= 0xAA) & ~np.isin(points, [0xAB, 0xAC, 0xAD, 0xAE, 0xAF, 0xB0, 0xB1, 0xB4, 0xB6, 0xB7, 0xB8, 0xBB, 0xBF, 0xD7, 0xF7])
    return ascii_letter | beyond & ~((points >= 0x2000) & (points <= 0x2BFF)) & ~((points >= 0x3000) & (points <= 0x3004))


def _scan(model: ToxicityModel, docs: DataFrame, keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            features = _features(shared.value, piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([piece.column(c) for c in keep] + [pa.array(f) for f in features.T], names=[*keep, *_FEATURES])

    types = dict(docs.dtypes)
    shape = ", ".join([f"{c} {types[c]}" for c in keep] + [f"{f} double" for f in _FEATURES])
    return docs.select(*keep, "text").mapInArrow(scan, shape)


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon and weights from ``labels`` (doc_id, toxic), of which a bounded sample is used.

    Without toxic labels the lexicon is empty and every text gets the same low score.
    """
    sample = bounded_sample(labels.where("toxic is not null").select("doc_id", "toxic"))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", F.coalesce("text", F.lit("")).alias("text"))
    toxic, clean = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = toxic or 0, clean or 0
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), WORDS))).alias("word")).where("length(word) > 2")
    ratio = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("good") + 0.5) / (clean + 1))
    terms = (
        words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where(F.col("bad") >= MIN_TEXTS).withColumn("ratio", ratio).where(F.col("ratio") >= MIN_RATIO)
        .orderBy(F.desc(F.log("ratio") * F.log("bad")), "word").limit(MAX_TERMS).collect())
    model = ToxicityModel(FuzzyLexicon([t["word"] for t in terms]), np.array([np.log(t["ratio"]) for t in terms] or [0.0]), np.zeros(len(_FEATURES) + 1))
    rows = _scan(model, texts, ["toxic"]).toPandas()
    model.weights = fit(rows[list(_FEATURES)].to_numpy(float), rows["toxic"].to_numpy(float))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the toxicity ``score`` (0 to 1) of every text; null and empty texts have no hit."""
    odds = F.lit(float(model.weights[0]))
    for weight, feature in zip(model.weights[1:], _FEATURES):
        odds = odds + F.lit(float(weight)) * F.col(feature)
    return _scan(model, docs, ["doc_id"]).select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
