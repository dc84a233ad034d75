"""Quality classifier with hierarchical empirical Bayes over sites.

A document classifier gives each text the probability of being good. Averages of these
over whole hosts and over the paths below them say what to expect of a document before
reading it. Sparse paths lean on their host and sparse hosts on all documents: beta
priors, which are the stronger the less hosts differ from each other, and paths from
their host. A document's final probability joins its own evidence with its path's.

All site figures come from sums grouped by host and path, so the size of one host
doesn't matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm import logistic
from planar.llm.outliers import STATISTICS, text_statistics
from planar.llm.storage import written

#: Least and greatest weight of the prior, in documents.
PRIOR_RANGE = (2.0, 1000.0)
#: Documents from which on a host or path counts when the spread between sites is measured.
SETTLED = 20
#: Part of a site's log-odds that counts beside the document's own evidence.
SITE_WEIGHT = 0.5
FEATURES = ("long", "short", "word_length", "odd_word_length", *STATISTICS[2:])


def _features() -> list[Column]:
    """Features of a row of text statistics, all 0 or above and defined without any word too."""
    words = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / words
    return [F.log1p("n_words"), (F.col("n_words") < 20).cast("double"), length, F.abs(length - 5),
            *(F.log1p(100 * F.col(name) / words) for name in STATISTICS[2:])]


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _squeezed(p: Column) -> Column:
    """A probability away from 0 and 1, so that its log-odds stay finite."""
    return F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))


def _strength(mean: float, spread: float | None) -> float:
    """Documents that a beta prior counts for, if averages around ``mean`` have the variance ``spread``."""
    low, high = PRIOR_RANGE
    return float(np.clip(mean * (1 - mean) / spread - 1, low, high)) if spread else high


def _described(docs: DataFrame) -> DataFrame:
    """doc_id, host, path and text statistics of documents."""
    return text_statistics(docs.select("doc_id", F.col("host").alias("lang"), F.col("path").alias("source"), "text")).withColumnsRenamed(
        {"lang": "host", "source": "path"})


def score_sites(spark: SparkSession, docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Quality of every document from its text, its host and its path.

    ``docs`` has doc_id, text, host and path; ``labels`` has doc_id and quality (0 or 1),
    of which a bounded sample trains the document classifier. The labels belong to ``docs``
    or, if given, to the documents ``labelled`` (doc_id, text). Returns doc_id,
    ``text_quality`` (the classifier alone), ``host_quality``, ``path_quality``,
    ``quality`` and ``kept`` (quality of at least a half). Null hosts or paths form
    groups of their own; repeated rows each count; null texts are texts without words.
    Without labels every text scores a half.
    """
    described = written(spark, _described(docs))
    sample = logistic.bounded_sample(labels.where("quality is not null").select(F.col("doc_id").alias("labelled"), "quality"
                                     ).withColumnRenamed("labelled", "doc_id"))
    taught = described
    if labelled is not None:
        none = F.lit(None).cast("string")
        taught = _described(labelled.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi").select("doc_id", "text", none.alias("host"), none.alias("path")))
    rows = taught.join(F.broadcast(sample), "doc_id").select(*(f.alias(n) for n, f in zip(FEATURES, _features())), "quality").toPandas()
    weights = logistic.fit(rows[list(FEATURES)].to_numpy(float), rows["quality"].to_numpy(float))
    scored = described.withColumn("p", _squeezed(1 / (1 + F.exp(-logistic.log_odds(weights, _features())))))

    paths = written(spark, scored.groupBy("host", "path").agg(F.sum("p").alias("path_sum"), F.count("*").alias("path_rows")))
    hosts = paths.groupBy("host").agg(F.sum("path_sum").alias("host_sum"), F.sum("path_rows").alias("host_rows"))
    every = hosts.agg(
        (F.sum("host_sum") / F.sum("host_rows")).alias("mean"),
        F.var_samp(F.when(F.col("host_rows") >= SETTLED, F.col("host_sum") / F.col("host_rows"))).alias("spread")).first()
    mean = min(1 - 1e-6, max(1e-6, every["mean"] if every["mean"] is not None else 0.5))
    strength = _strength(mean, every["spread"])

    hosts = hosts.select(
        F.col("host").alias("h"), (F.col("host_sum") / F.col("host_rows")).alias("host_mean"),
        ((F.col("host_sum") + strength * mean) / (F.col("host_rows") + strength)).alias("host_quality"))
    below = paths.join(hosts, F.col("host").eqNullSafe(F.col("h")))
    apart = F.col("path_sum") / F.col("path_rows") - F.col("host_mean")
    path_strength = _strength(mean, below.where(F.col("path_rows") >= SETTLED).agg(F.avg(apart * apart)).first()[0])
    sites = below.select(
        "h", F.col("path").alias("q"), "host_quality",
        ((F.col("path_sum") + path_strength * F.col("host_quality")) / (F.col("path_rows") + path_strength)).alias("path_quality"))
    joined = scored.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q")))
    odds = _odds(F.col("p")) + SITE_WEIGHT * (_odds(_squeezed(F.col("path_quality"))) - float(np.log(mean / (1 - mean))))
    quality = 1 / (1 + F.exp(-odds))
    return joined.select("doc_id", F.col("p").alias("text_quality"), "host_quality", "path_quality",
                         quality.alias("quality"), (quality >= 0.5).alias("kept"))
