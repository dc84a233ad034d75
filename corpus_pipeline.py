"""Turn a table of documents into training tokens, one stage after another.

``STAGES`` names the stages in order. Each takes (spark, docs, tables_dir) and works on
all that the stage before it kept; all but the last return the columns they were given.
``run`` writes the result of every stage as Parquet and gives it to the next.

Ids tell documents apart, so rows that share one are judged together: if one of them goes,
all do. Rows without an id cannot be named and stay. Null, empty and letterless texts go with the
first stage. Texts are read whole, however long. Other columns, whatever their names, pass
through all stages but the last, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planar.llm import bpe, decontaminate, language_id, minmax_dedup, secrets
from planar.llm.storage import written
from planar.session import table_path


def _without(spark: SparkSession, docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``decisions`` (doc_id, kept) turns down.

    The ids that go are stored first: Spark then knows their size and, if they are few,
    sends them to the documents instead of moving the documents.
    """
    gone = written(spark, decisions.where(~F.col("kept")).select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as it is after a change of the texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language stays unclear, such as those without any letter."""
    languages, model = language_id.train(docs, "lang")
    evidence = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))
    return _without(spark, docs, language_id.identify(spark, evidence, languages, model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of every group of near-duplicates."""
    return _without(spark, docs, minmax_dedup.find_near_duplicates(spark, docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _measured(decontaminate.remove_passages(spark, docs, spark.read.parquet(table_path(tables_dir, "benchmark"))))


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return _measured(secrets.mask_secrets(spark, docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every text that is left."""
    return bpe.encode_documents(spark, docs)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret masking", mask_credentials),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns doc_id and token_ids."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for _, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir))
    return docs
