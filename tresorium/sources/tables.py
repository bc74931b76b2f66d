"""Reading the raw treasury extracts.

Each extract is one Parquet dataset per table under a data folder.  Schemas are
the ones the extracts are written with; the streaming readers declare them
explicitly (see :data:`PAYABLES_SCHEMA` and friends).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYABLES_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("actual_payment_date", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
])

RECEIVABLES_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("expected_payment_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("actual_payment_date", T.DateType()),
    T.StructField("recorded_at", T.TimestampType()),
])

FX_QUOTES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency_pair", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
