"""Packaged merge, streaming-ingest and CSV-loading jobs.

Merges and streams build their table under a fresh folder of the session's shared
folder, merging all of the extract into an empty table, and return the
table's latest committed version.  The streams read every extract file named
``<table>*.parquet`` in the data folder (for example ``payables.parquet`` or
``payables-2024-07-01.parquet``); files arriving later are picked up by the
next run from the same checkpoint.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.plans.inputs import raw
from tresorium.session import output_path
from tresorium.sources.csv_extracts import EXTRACTS, read_extract, require_files
from tresorium.sources.ledgers import PAYABLES, RECEIVABLES, clean_fx, current_ledger, write_table
from tresorium.sources.upsert import merge_ledger
from tresorium.streaming import ingest


def payables_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_ledger(spark, output_path(spark, "payables_table"), raw(spark, data_dir, "payables"), PAYABLES)


def receivables_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_ledger(spark, output_path(spark, "receivables_table"), raw(spark, data_dir, "receivables"),
                        RECEIVABLES)


def extract_files(data_dir: str, name: str) -> str:
    """Glob of a table's extract files in a data folder."""
    return os.path.join(data_dir, f"{name}*.parquet")


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = output_path(spark, f"{name}_stream")
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def payables_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_paths(spark, "payables")
    return ingest.ingest_payables(spark, extract_files(data_dir, "payables"), table, checkpoint)


def receivables_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    table, checkpoint = _stream_paths(spark, "receivables")
    return ingest.ingest_receivables(spark, extract_files(data_dir, "receivables"), table, checkpoint)


def fx_quotes_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = output_path(spark, "fx_quotes_stream")
    return ingest.ingest_fx_quotes(spark, extract_files(data_dir, "fx_quotes"), os.path.join(base, "quotes"),
                                   os.path.join(base, "rates"), os.path.join(base, "checkpoint"))


def load_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the CSV extracts of ``folder`` into both ledger tables and the rate table.

    Rejected records are written to a table of their own, with file and reason.  Returns
    one row per invoice of both ledgers.
    """
    require_files(spark, folder)
    extracts = {table: read_extract(spark, folder, table) for table in EXTRACTS}
    accepted = {table: records for table, (records, _) in extracts.items()}
    write_table(reduce(DataFrame.unionByName, [rejected for _, rejected in extracts.values()]),
                output_path(spark, "rejected_records"))
    write_table(clean_fx(accepted["fx_quotes"]), output_path(spark, "fx_rates"))
    ledgers = []
    for spec in (PAYABLES, RECEIVABLES):
        ledger = write_table(current_ledger(accepted[spec.name], spec), output_path(spark, f"{spec.name}_ledger"))
        ledgers.append(ledger.select(
            F.lit(spec.name).alias("ledger"), "invoice_id", F.col(spec.party).alias("party"), "issue_date",
            F.col(spec.target_date).alias("planned_date"), "amount", "currency", "actual_payment_date", "recorded_at"))
    return ledgers[0].unionByName(ledgers[1])
