"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Every stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with the
columns of ``documents``; the last one returns token ids.  :func:`run` writes each
stage's result to the shared folder and reads it again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.llm.bpe import encode_texts
from tresorium.llm.decontaminate import without_contamination
from tresorium.llm.quality_rules import judge_quality
from tresorium.llm.secret_scan import redact_secrets
from tresorium.llm.simhash import near_duplicates
from tresorium.session import output_path
from tresorium.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs`` but for the keys in ``dropped``.

    The keys are written first.  Their size is then known before the join is planned, so that
    Spark broadcasts them up to its threshold and moves whole texts only beyond it.
    """
    path = output_path(docs.sparkSession, "dropped")
    dropped.write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), key, "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    # As one column, the document's own columns can't clash with the verdict.
    return judge_quality(docs.select("text", F.struct("*").alias("document"))).where("kept").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate class; documents without an id stay."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return _without(docs, others, "doc_id").select(*docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item; the text alone decides, so that documents without an id can go too."""
    return without_contamination(docs, read_table(spark, data_dir, "benchmark"))


def redact_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets replaced and their length brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids``, the token ids as little-endian 32-bit integers."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("secret scans", redact_documents),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = output_path(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
