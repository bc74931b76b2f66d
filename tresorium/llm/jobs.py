"""Packaged text jobs: ``(spark, data_dir) -> DataFrame`` over ``documents`` and ``pages``.

Each job applies one operator of this package to a whole table with its production
settings and adds the digest columns by which results can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.llm import bpe, decontaminate, language_model, main_text, phrases, quality_model, quality_rules, secret_scan, sharding, simhash, substring_dedup, url_rules
from tresorium.sources.tables import read_table

SHARDS = 40

#: Host, path prefix and verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document under a language model of the corpus; a tenth of the documents is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = _documents(spark, data_dir)
    model = language_model.train(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in every document, with counts of the basic kinds and a digest of their spans."""
    found = secret_scan.find_secrets(_documents(spark, data_dir))
    basic = F.filter("secrets", lambda s: s.kind.isin(*secret_scan.BASE_KINDS))
    return found.select("doc_id", *(_count_kind(k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS),
                        F.sha2(_joined(basic), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def _count_kind(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, whether it fails the basic rules, and whether it is kept."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judge_quality(_documents(spark, data_dir), keep_measures=names)
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return judged.select("doc_id", *names, failed.alias("base_failed"), "kept")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_texts(_documents(spark, data_dir), file, decoded=True)
    return encoded.select("doc_id", F.expr("cast(octet_length(ids) / 4 as long)").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, exact or edited, with the score of the alignment."""
    return decontaminate.find_contamination(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learnt quality score for every document; a quarter of the documents is held out of the learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = quality_model.score_quality(_documents(spark, data_dir), read_table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats long passages that occur earlier, and a digest of what remains."""
    return substring_dedup.remove_repeats(_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow or block verdict for every page, with the rule that decided it."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    judged = url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the smallest id of each one's near-duplicate class."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to shards of nearly equal bytes, with their place in the shard."""
    records = _documents(spark, data_dir).select(
        "doc_id", sharding.record_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        sharding.virtual_slot("doc_id", "text").alias("virtual_slot"))
    slot_map = sharding.write_slot_map(spark, sharding.slot_sizes(records), SHARDS)
    placed = sharding.place(records, slot_map, "doc_id", "text_crc32", "size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other surroundings."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together most firmly, with their exact counts."""
    return phrases.collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
