"""The operators applied to the tables of a data folder, each as ``fn(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm import bpe, decontaminate, language_id, line_blocks, minmax_dedup, outliers, secrets, site_quality, suffix_dedup, toxicity
from planar.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether plain rules and the robust outlier test keep it."""
    return outliers.judge(spark, _table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat passages of the benchmark, and of which items."""
    found = decontaminate.find_passages(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.size("starts") > 0).alias("contaminated"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of byte-level BPE ids, and digests of the ids and of what they decode to."""
    return bpe.round_trip_digests(spark, _table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document from its text, its declared language and its source."""
    docs = _table(spark, tables_dir, "documents")
    languages, model = language_id.train(docs, "lang")
    rows = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    return language_id.identify(spark, rows, languages, model)


def _host(url: str) -> Column:
    return F.regexp_extract(url, r"^[a-z]+://(?:[^/@]*@)?(?:www\.)?([^/:?#]+)", 1)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page from its main text, its markup, its address suffix and its host."""
    languages, model = language_id.train(_table(spark, tables_dir, "documents"), "lang")
    pages = _table(spark, tables_dir, "pages")
    host = _host("url")
    evidence = pages.select(
        F.col("page_id").alias("doc_id"), F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z-]+)""", 1).alias("declared"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"), host.alias("host"))
    texts = line_blocks.extract_pages(pages).select(F.col("page_id").alias("doc_id"), "text")
    return language_id.identify(spark, texts.join(evidence, "doc_id"), languages, model).withColumnRenamed("doc_id", "page_id")


def site_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and from what its source and the source's section are like."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    return site_quality.score_sites(spark, docs, _table(spark, tables_dir, "labels"))


def page_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every page from its main text, its host and the first folder of its address.

    The text classifier learns from the labelled documents.
    """
    pages = line_blocks.extract_pages(_table(spark, tables_dir, "pages"))
    folder = F.regexp_extract("url", r"^[a-z]+://[^/?#]+(/[^/?#]+/)", 1)
    texts = pages.select(F.col("page_id").alias("doc_id"), "text", _host("url").alias("host"), folder.alias("path"))
    scores = site_quality.score_sites(spark, texts, _table(spark, tables_dir, "labels"), _table(spark, tables_dir, "documents"))
    return scores.withColumnRenamed("doc_id", "page_id")


def linked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the credentials found by plain patterns, and all spans including linked parts."""
    found = secrets.find_secrets(spark, _table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: secrets.kind_name(s["kind"]) == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in secrets.STRONG), F.sha2(secrets.spans_text(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        secrets.spans_text(F.array_sort(F.concat("strong", "linked"))).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return line_blocks.extract_pages(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest are marked as held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(spark, docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    return minmax_dedup.find_near_duplicates(spark, _table(spark, tables_dir, "documents"), words=3, percent=85)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left once strings of 100 bytes that occur earlier are removed."""
    found = suffix_dedup.find_repeats(spark, _table(spark, tables_dir, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), "kept_sha256")
