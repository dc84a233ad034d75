"""Quality rules by robust multivariate outliers of text statistics.

Every document gets a handful of plain statistics: words, characters, markup symbols,
repeated lines, passages and neighbouring words. Their logarithms form a short vector, and each
group of documents of one language and source gets a robust centre and scatter of
those vectors: the minimum covariance determinant, the mean and covariance of the
share of rows that lie closest together. A document whose Mahalanobis distance from
its group's centre is beyond a chi-squared quantile is rejected. Small groups say too
little about what is normal, so each estimate is drawn towards that of all documents, the
more the fewer rows stand behind it.

The search starts from all rows of a group and from several small random draws, as a single
start may settle on a core that holds outliers; the least determinant wins. Starts are
refined by concentration steps. Each step is one grouped aggregation
over all rows: rows fall into narrow bins of their distance to the current centre, and
the sums of the nearest bins that hold the wanted share give the next estimate. A task
sends one row per group and bin, so a source with a third of all documents is no
heavier than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planar.llm.storage import written
from planar.llm.textbatch import SPACES, SpanHasher, Texts, byte_set, mix, pieces, window_hashes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_doubled_words")
#: Words in a window; a window found twice in one text marks its words as repeated.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Share of a group's rows that the robust estimate rests on.
CORE_SHARE = 0.75
#: Variance of normal rows over that of their nearest three quarters, in six dimensions.
WIDENING = 1.36
#: Starts from a few random rows, besides the one from all rows, and the rows of each.
DRAWS = 3
DRAWN_ROWS = 18
#: Concentration steps of all starts, and further ones of the best.
EARLY_STEPS, LATE_STEPS = 2, 2
#: The estimate of all documents counts as much as this many rows of a group.
PRIOR_ROWS = 200
#: The group of all documents; the names of others are JSON objects.
EVERYTHING = "all"
#: Least standard deviation of each feature, since most texts have no symbol or repeat at all.
SPREAD_FLOOR = (0.5, 0.1, 0.5, 0.5, 0.7, 0.7)
#: Squared distance that one in 100,000 rows of six normal features exceeds.
MAX_DISTANCE = 33.1
BINS_PER_UNIT = 16

_SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_DIMS = range(len(SPREAD_FLOOR))
_PAIRS = [(i, j) for i in _DIMS for j in _DIMS if i <= j]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        texts = Texts(piece.column("text"))
        data, n = texts.data, len(texts)
        hasher = SpanHasher(data)
        starts, ends = texts.runs(SPACES)
        row = texts.row_of(starts)
        in_word = ~SPACES[data]

        line_starts, line_ends = texts.runs(byte_set((0x0A, 0x0A)))
        worded = np.concatenate([[0], np.cumsum(in_word)])
        full = worded[line_ends] > worded[line_starts]
        line_starts, line_ends = line_starts[full], line_ends[full]
        line_row = texts.row_of(line_starts)
        line_keys = mix(hasher(line_starts, line_ends) + line_row.astype(np.uint64))
        repeated = pd.Series(line_keys).duplicated().to_numpy()

        windows = window_hashes(hasher(starts, ends), WINDOW)
        own = np.flatnonzero(row[:len(windows)] == row[WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
        again = own[pd.Series(mix(windows[own] + row[own].astype(np.uint64))).duplicated(keep=False).to_numpy()]
        cover = np.zeros(len(starts) + 1, dtype=np.int64)
        cover[again] += 1
        cover[again + WINDOW] -= 1
        covered = np.cumsum(cover)[:-1] > 0

        words = mix(hasher(starts, ends) + row.astype(np.uint64))
        doubled = np.flatnonzero(words[1:] == words[:-1])

        columns = {
            "n_words": np.bincount(row, minlength=n),
            "word_chars": texts.sum_by_text(in_word & ((data & 0xC0) != 0x80)),
            "n_symbols": texts.sum_by_text(_SYMBOLS[data]),
            "n_dup_lines": np.bincount(line_row[repeated], minlength=n),
            "n_repeat_words": np.bincount(row[covered], minlength=n),
            "n_doubled_words": np.bincount(row[doubled], minlength=n),
        }
        rest = [piece.column(name) for name in piece.schema.names if name != "text"]
        names = [name for name in piece.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            rest + [pa.array(columns[s].astype(np.int64)) for s in STATISTICS], names=names + list(STATISTICS))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the statistics of every text; a null text has none of anything."""
    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        _statistics, "doc_id long, lang string, source string, " + ", ".join(f"{s} long" for s in STATISTICS))


def base_failed() -> F.Column:
    """The plain rules: too few words, or too large a share of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _features() -> list[F.Column]:
    """Logarithms of length, word length and the shares of symbols and repeats; the first two are null without words."""
    words = F.greatest("n_words", F.lit(1))
    per_word = lambda name: F.log1p(100 * F.col(name) / words)
    return [F.log("n_words"), F.log(F.col("word_chars") / words),
            per_word("n_symbols"), per_word("n_dup_lines"), per_word("n_repeat_words"),
            per_word("n_doubled_words")]


def _sums() -> list[F.Column]:
    return [F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in _DIMS),
            *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in _PAIRS)]


def _estimate(frames: Iterator[pd.DataFrame], scale: float) -> Iterator[pd.DataFrame]:
    """Turn the sums of each start of a group into centre, scatter, inverse scatter and volume."""
    floor = np.diag(np.square(SPREAD_FLOOR))
    for frame in frames:
        rows = []
        for r in frame.to_dict("records"):
            centre = np.array([r[f"s{i}"] for i in _DIMS]) / r["n"]
            scatter = np.empty((len(_DIMS), len(_DIMS)))
            for i, j in _PAIRS:
                scatter[i, j] = scatter[j, i] = r[f"s{i}{j}"] / r["n"] - centre[i] * centre[j]
            scatter = scatter * scale + floor
            rows.append((r["group"], r["start"], centre.tolist(), scatter.ravel().tolist(), np.linalg.inv(scatter).ravel().tolist(), np.linalg.slogdet(scatter)[1]))
        yield pd.DataFrame(rows, columns=["group", "start", "centre", "scatter", "inverse", "volume"])


_ESTIMATES = "group string, start int, centre array<double>, scatter array<double>, inverse array<double>, volume double"


def _with_distance(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of every row to the centres of its group."""
    joined = points.join(estimates.drop("scatter", "volume"), "group", "left")
    away = [F.col(f"x{i}") - F.col("centre")[i] for i in _DIMS]
    size = len(_DIMS)
    terms = [away[i] * away[j] * F.col("inverse")[i * size + j] * (1 if i == j else 2) for i, j in _PAIRS]
    return joined.withColumn("distance", sum(terms[1:], terms[0])).drop("centre", "inverse")


def _first_estimates(points: DataFrame) -> DataFrame:
    """One estimate from all rows of each group, and ``DRAWS`` from a few rows drawn by hash."""
    drawn = points.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(DRAWS))))
    by_chance = Window.partitionBy("group", "start").orderBy(F.xxhash64("start", "doc_id", *(f"x{i}" for i in _DIMS)))
    few = drawn.withColumn("row", F.row_number().over(by_chance)).where(F.col("row") <= DRAWN_ROWS).drop("row")
    sums = points.groupBy("group", F.lit(0).alias("start")).agg(*_sums()).unionByName(few.groupBy("group", "start").agg(*_sums()))
    return sums.mapInPandas(partial(_estimate, scale=1.0), _ESTIMATES)


def _concentrated(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """The estimates from the ``CORE_SHARE`` of rows that lie nearest to each given one."""
    nearest = Window.partitionBy("group", "start").orderBy("bin")
    before = F.coalesce(F.sum("n").over(nearest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = CORE_SHARE * F.sum("n").over(Window.partitionBy("group", "start")) - before
    names = ["n", *(f"s{i}" for i in _DIMS), *(f"s{i}{j}" for i, j in _PAIRS)]
    binned = _with_distance(points, estimates).withColumn("bin", F.floor(F.log1p(F.greatest("distance", F.lit(0.0))) * BINS_PER_UNIT))
    # The last bin counts with the share that is still wanted, so all cores of a group are equally large.
    core = binned.groupBy("group", "start", "bin").agg(*_sums()).withColumn("part", F.least(wanted / F.col("n"), F.lit(1.0))).where("part > 0").groupBy(
        "group", "start").agg(*(F.sum(F.col(c) * F.col("part")).alias(c) for c in names))
    return core.mapInPandas(partial(_estimate, scale=WIDENING), _ESTIMATES)


def _shrunk(frames: Iterator[pd.DataFrame], centre: np.ndarray, scatter: np.ndarray) -> Iterator[pd.DataFrame]:
    """Draw each group's estimate towards that of all documents, the more the fewer rows it has."""
    for frame in frames:
        rows = []
        for r in frame.to_dict("records"):
            own = r["size"] / (r["size"] + PRIOR_ROWS)
            mixed = own * np.array(r["scatter"]) + (1 - own) * scatter
            rows.append((r["group"], (own * np.array(r["centre"]) + (1 - own) * centre).tolist(), np.linalg.inv(mixed.reshape(len(_DIMS), -1)).ravel().tolist()))
        yield pd.DataFrame(rows, columns=["group", "centre", "inverse"])


def robust_estimates(spark: SparkSession, points: DataFrame) -> DataFrame:
    """The minimum covariance determinant of each ``group`` of ``points`` (group, doc_id, x0...).

    Every start takes ``EARLY_STEPS`` concentration steps; the one whose core then has the
    scatter of least determinant goes on for ``LATE_STEPS`` more. The scatter of the nearest
    rows is too small for the whole group, so it is widened by the factor that makes it
    right for normal data.
    """
    estimates = written(spark, _first_estimates(points))
    for _ in range(EARLY_STEPS):
        estimates = written(spark, _concentrated(points, estimates))
    best = F.min_by(F.struct(*estimates.columns), F.struct("volume", "start"))
    estimates = written(spark, estimates.groupBy(F.col("group").alias("of")).agg(best.alias("best")).select("best.*"))
    for _ in range(LATE_STEPS):
        estimates = written(spark, _concentrated(points, estimates))
    return estimates


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Statistics, squared distance and verdict of every document.

    Returns doc_id, the statistics, ``base_failed``, ``kept`` and ``distance``. Rows that
    fail the plain rules shape no estimate and have no distance. Null languages or sources
    form groups of their own. Very long texts are read whole, and other columns are ignored.
    Repeated rows each get their verdict, and an empty table gives an empty result.
    """
    stats = written(spark, text_statistics(docs)).withColumn("base_failed", base_failed())
    points = stats.select(
        "doc_id", *STATISTICS, "base_failed", F.to_json(F.struct("lang", "source")).alias("group"), *(f.alias(f"x{i}") for i, f in enumerate(_features())))
    # Every sound row shapes the estimate of its own group and that of all documents.
    shaping = points.where("not base_failed").select(
        F.explode(F.array("group", F.lit(EVERYTHING))).alias("group"), "doc_id", *(f"x{i}" for i in _DIMS))
    found = robust_estimates(spark, shaping)
    overall = found.where(F.col("group") == EVERYTHING).first()
    if overall:
        sizes = points.where("not base_failed").groupBy("group").agg(F.count("*").alias("size"))
        shrink = partial(_shrunk, centre=np.array(overall["centre"]), scatter=np.array(overall["scatter"]))
        estimates = found.join(sizes, "group").select("group", "size", "centre", "scatter").mapInPandas(shrink, "group string, centre array<double>, inverse array<double>")
    else:
        estimates = found.select("group", "centre", "inverse")
    estimates = written(spark, estimates)
    return _with_distance(points, estimates).select(
        "doc_id", *STATISTICS, "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).alias("kept"),
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"))
