"""Loading the inputs every job starts from.

The packaged jobs read raw extracts from a data folder and reduce them to the
current ledgers and the clean FX table.  ``REPORT_DATE`` is the as-of date the
packaged jobs report on; operators themselves always take ``as_of`` explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tresorium.session import output_path
from tresorium.sources.ledgers import clean_fx, current_payables, current_receivables, write_grouped_table, write_table
from tresorium.sources.tables import read_table

REPORT_DATE = dt.date(2024, 7, 1)


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def current_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_payables(read_table(spark, data_dir, "payables"))


WRITTEN_AP = ["invoice_id", "vendor", "currency", "amount", "due_date", "actual_payment_date", "payment_lag_days"]


def written_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current payables, written once for jobs that read them several times; only what scoring and reports use."""
    return write_table(current_ap(spark, data_dir).select(*WRITTEN_AP), output_path(spark, "current_payables"))


def written_ap_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of :func:`written_ap`, grouped by vendor and currency for the search of similar payments."""
    return write_grouped_table(current_ap(spark, data_dir).select(*WRITTEN_AP), output_path(spark, "current_payables"), "vendor", "currency")


def current_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_receivables(read_table(spark, data_dir, "receivables"))


def written_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current receivables, written once like :func:`written_ap`."""
    return write_table(current_ar(spark, data_dir).select(
        "invoice_id", "customer", "currency", "amount", "expected_payment_date", "actual_payment_date", "collection_lag_days"),
        output_path(spark, "current_receivables"))


def fx(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_fx(read_table(spark, data_dir, "fx_quotes"))
