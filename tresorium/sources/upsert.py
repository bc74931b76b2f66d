"""Idempotent merges into versioned ledger and rate tables.

A versioned table is a folder of numbered snapshots, ``v00000001`` and up, each a
complete Parquet dataset.  A snapshot is committed by writing a marker file last.
Readers only ever see committed snapshots, so a merge that dies part-way leaves the
table as it was, and rerunning it gives the same result.

Ledger tables are dealt to buckets by a hash of ``invoice_id``.  What is versioned is
only the short list that says where the rows of each bucket lie.  A merge finds the
buckets in which the batch brings something newer, rewrites these alone into a new
folder, and commits a list that points to them and, for all other buckets, to the
folders written earlier.  Replaced folders stay for readers that still use them.

Ledger rule: per ``invoice_id`` the row with the greatest ``recorded_at``
wins; on equal ``recorded_at`` the stored row stays.  The rule is
commutative and idempotent, so any split of the input into batches, in any
order, with any batch repeated, converges to the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tresorium.functions.columns import norm_currency
from tresorium.sources.ledgers import LedgerSpec, fx_derived, require_columns

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str, committed_only: bool) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            if not committed_only or fs.exists(marker):
                out.append(int(name[1:]))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return _versions(spark, root, committed_only=True)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The latest committed version, or an empty table with ``schema``."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def commit_version(df: DataFrame, root: str) -> DataFrame:
    """Writes ``df`` as the next version of ``root`` and commits it."""
    spark = df.sparkSession
    # Numbers of uncommitted attempts are skipped, never reused or removed.
    existing = _versions(spark, root, committed_only=False)
    nxt = (existing[-1] if existing else 0) + 1
    path = version_path(root, nxt)
    fs, _ = _fs(spark, path)
    df.write.mode("errorifexists").parquet(path)
    fs.create(spark._jvm.org.apache.hadoop.fs.Path(path, COMMIT_MARKER)).close()
    return spark.read.schema(df.schema).parquet(path)


def normalise_batch(batch: DataFrame, spec: LedgerSpec) -> DataFrame:
    require_columns(batch, spec.required + ["recorded_at"], spec.name)
    return batch.select(*[norm_currency(c).alias(c) if c == "currency" else F.col(c)
                          for c in spec.base_columns])


def newest_rows(both: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Latest version per invoice over stored (``_stored`` = 1) and incoming rows; stored rows win ties."""
    w = Window.partitionBy("invoice_id").orderBy(F.col("recorded_at").desc(), F.col("_stored").desc())
    return both.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*spec.base_columns)


#: Buckets of a new ledger table.  More of them let small batches rewrite less, and cost more files.
BUCKETS = 32
BUCKET_LIST_SCHEMA = T.StructType([
    T.StructField("bucket", T.IntegerType()),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("path", T.StringType()),
])


def _bucket_list(spark: SparkSession, root: str) -> list:
    """Where the rows of each bucket lie; at most one entry for each bucket."""
    return read_latest(spark, f"{root}/buckets", BUCKET_LIST_SCHEMA).collect()


def _read_buckets(spark: SparkSession, places: list, schema: T.StructType) -> DataFrame:
    if not places:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(place.path for place in places))


def read_ledger(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The ledger table at ``root`` as last committed, or an empty table with ``schema``."""
    return _read_buckets(spark, _bucket_list(spark, root), schema)


def merge_ledger(spark: SparkSession, root: str, batch: DataFrame, spec: LedgerSpec, buckets: int = BUCKETS) -> DataFrame:
    """Merges a batch of extract rows into the ledger table at ``root``; returns the table afterwards.

    ``buckets`` counts for a new table only.  A batch that brings nothing newer writes nothing.
    """
    rows = normalise_batch(batch, spec)
    places = _bucket_list(spark, root)
    buckets = places[0].buckets if places else buckets
    # The shuffle deals rows by the same hash, so that each of its partitions holds rows of one bucket.
    bucket = F.pmod(F.hash("invoice_id"), F.lit(buckets))
    incoming = rows.groupBy("invoice_id").agg(F.max("recorded_at").alias("recorded_at"))
    stored = _read_buckets(spark, places, rows.schema).select("invoice_id", F.col("recorded_at").alias("known"))
    newer = incoming.join(stored, "invoice_id", "left").where("known is null or recorded_at > known")
    changed = {row.bucket for row in newer.select(bucket.alias("bucket")).distinct().collect()}
    if not changed:
        return _read_buckets(spark, places, rows.schema)

    old = _read_buckets(spark, [place for place in places if place.bucket in changed], rows.schema)
    both = old.withColumn("_stored", F.lit(1)).unionByName(rows.where(bucket.isin(*changed)).withColumn("_stored", F.lit(0)))
    tasks = buckets * max(1, round(int(spark.conf.get("spark.sql.shuffle.partitions")) / buckets))
    folder = f"{root}/rows/{uuid.uuid4().hex}"
    newest_rows(both.repartition(tasks, "invoice_id"), spec).withColumn("bucket", bucket).write.partitionBy("bucket").parquet(folder)
    kept = [tuple(place) for place in places if place.bucket not in changed]
    listed = kept + [(k, buckets, f"{folder}/bucket={k}") for k in sorted(changed)]
    commit_version(spark.createDataFrame(listed, BUCKET_LIST_SCHEMA).coalesce(1), f"{root}/buckets")
    return read_ledger(spark, root, rows.schema)


RAW_QUOTES_SCHEMA = T.StructType([
    T.StructField("currency_pair", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("quoted", T.DoubleType()),
])


def merge_quotes(spark: SparkSession, quotes_root: str, rates_root: str, batch: DataFrame,
                 rates_schema: T.StructType) -> DataFrame:
    """Adds new ``(pair, date)`` quotes and recomputes the clean rates of the pairs they touch.

    A quote already stored is not added again.  A late quote (dated before
    stored ones) changes the forward fill, returns and volatility after it,
    so every touched pair's derived rows are recomputed from its full quote
    history; untouched pairs are carried over.
    """
    require_columns(batch, ["date", "currency_pair", "rate"], "fx_quotes")
    incoming = batch.groupBy("currency_pair", "date").agg(F.max("rate").alias("quoted"))
    stored = read_latest(spark, quotes_root, RAW_QUOTES_SCHEMA)
    new = incoming.join(stored.select("currency_pair", "date"), ["currency_pair", "date"], "left_anti")
    merged_quotes = commit_version(stored.unionByName(new), quotes_root)
    # All pairs of the batch, not only those with new quotes: after a stop between the two
    # commits, the same batch brings no new quote but must still bring the rates up to date.
    touched = incoming.select("currency_pair").distinct()
    old_rates = read_latest(spark, rates_root, rates_schema)
    keep = old_rates.join(touched, "currency_pair", "left_anti")
    fresh = fx_derived(merged_quotes.join(touched, "currency_pair", "left_semi"))
    return commit_version(keep.unionByName(fresh.select(*rates_schema.fieldNames())), rates_root)
