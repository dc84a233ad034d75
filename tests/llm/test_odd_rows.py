"""Every corpus operator on odd tables: nulls, empty and long texts, repeated rows, clashing columns, no rows."""

import pytest
from pyspark.sql import functions as F

from planar.llm import bpe, decontaminate, language_id, line_blocks, minmax_dedup, outliers, periodic_runs, secrets, site_quality, suffix_dedup, toxicity

SHAPE = "doc_id long, text string, lang string, source string, label string, node long, n_words long, p double"
WORDS = " ".join(f"word{i}" for i in range(60))
ROWS = [(1, None, None, None), (2, "", "en", "a"), (3, WORDS, "en", "a"), (4, WORDS, "en", None), (4, WORDS, "en", None),
        (5, "\r\n \t", "fr", "b"), (6, "x" * 300_000, "fr", "b"), (7, "é 日本 \U0001f389 " * 50, None, "b")]


def languages(spark, docs):
    known, model = language_id.train(docs, "lang")
    return language_id.identify(spark, docs.withColumns({"declared": F.col("lang"), "suffix": F.lit(None).cast("string"), "host": F.col("source")}), known, model)


OPERATORS = {
    "outliers": outliers.judge,
    "repeats": suffix_dedup.find_repeats,
    "languages": languages,
    "near duplicates": minmax_dedup.find_near_duplicates,
    "sites": lambda spark, docs: site_quality.score_sites(
        spark, docs.withColumns({"host": F.col("source"), "path": F.col("lang")}), docs.select("doc_id", F.lit(1).alias("quality")).distinct()),
    "secrets": secrets.find_secrets,
    "masks": secrets.mask_secrets,
    "pages": lambda spark, docs: line_blocks.extract_pages(docs.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), "label")),
    "toxicity": lambda spark, docs: toxicity.score(docs, toxicity.train(spark, docs, docs.select("doc_id", F.lit(0).alias("toxic")).distinct())),
    "passages": lambda spark, docs: decontaminate.find_passages(spark, docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "tokens": bpe.encode_documents,
    "runs": lambda spark, docs: periodic_runs.collapse_runs(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_comes_back_for_each_row(spark, name):
    docs = spark.createDataFrame([(*row, "x", 9, 9, 0.5) for row in ROWS], SHAPE)
    found = OPERATORS[name](spark, docs)
    key = "page_id" if name == "pages" else "doc_id"
    assert sorted(r[key] for r in found.collect()) == [r[0] for r in ROWS]


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark, spark.createDataFrame([], SHAPE)).collect() == []
