"""Structured Streaming ingestion of extract files into the ledger and rate tables.

Each stream reads Parquet extract files with a declared schema and merges
every micro-batch into a versioned table (see :mod:`tresorium.sources.upsert`)
from ``foreachBatch``.  The merges are idempotent, so a micro-batch that is
replayed after a restart from the checkpoint (because it ran but was not yet
recorded as done) leaves the table unchanged: every file is applied exactly
once in effect.  ``availableNow`` processes what is there and stops, which
suits scheduled runs; a long-running trigger works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tresorium.sources.ledgers import PAYABLES, RECEIVABLES, LedgerSpec
from tresorium.sources.tables import FX_QUOTES_SCHEMA, PAYABLES_SCHEMA, RECEIVABLES_SCHEMA
from tresorium.sources.upsert import merge_ledger, merge_quotes, read_latest, read_ledger

RATES_SCHEMA = T.StructType([
    T.StructField("currency_pair", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("quote_currency", T.StringType()),
    T.StructField("daily_return", T.DoubleType()),
    T.StructField("volatility_30d", T.DoubleType()),
])


def _run(query_builder, checkpoint: str) -> None:
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _reader(spark: SparkSession, schema: T.StructType, source: str, max_files: int | None):
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def ingest_ledger(spark: SparkSession, source: str, table_root: str, checkpoint: str, spec: LedgerSpec,
                  schema: T.StructType, max_files_per_batch: int | None = None) -> DataFrame:
    """Streams extract files at ``source`` into the ledger table; returns the table afterwards."""
    stream = _reader(spark, schema, source, max_files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_ledger(batch.sparkSession, table_root, batch, spec)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return read_ledger(spark, table_root, T.StructType([schema[c] for c in spec.base_columns]))


def ingest_payables(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                    max_files_per_batch: int | None = None) -> DataFrame:
    return ingest_ledger(spark, source, table_root, checkpoint, PAYABLES, PAYABLES_SCHEMA, max_files_per_batch)


def ingest_receivables(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                       max_files_per_batch: int | None = None) -> DataFrame:
    return ingest_ledger(spark, source, table_root, checkpoint, RECEIVABLES, RECEIVABLES_SCHEMA,
                         max_files_per_batch)


def ingest_fx_quotes(spark: SparkSession, source: str, quotes_root: str, rates_root: str, checkpoint: str,
                     max_files_per_batch: int | None = None) -> DataFrame:
    """Streams quote files into the raw quote table and keeps the clean rate table current."""
    stream = _reader(spark, FX_QUOTES_SCHEMA, source, max_files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_quotes(batch.sparkSession, quotes_root, rates_root, batch, RATES_SCHEMA)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return read_latest(spark, rates_root, RATES_SCHEMA)
