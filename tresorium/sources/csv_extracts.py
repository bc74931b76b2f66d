"""Extracts that arrive as CSV files.

Columns are found by the names in the header, in any order.  Text is kept as it is:
quotes, commas, line breaks and edge spaces survive, and a missing value differs from
an empty text.  As a record may span lines, one task reads a file from start to end;
a large extract should therefore be a folder of several files, all with one column order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tresorium.sources.ledgers import FX_REQUIRED, PAYABLES, RECEIVABLES, require_columns
from tresorium.sources.tables import FX_QUOTES_SCHEMA, PAYABLES_SCHEMA, RECEIVABLES_SCHEMA

# File name, schema and required columns of each extract.
EXTRACTS = {
    "payables": ("ap_data.csv", PAYABLES_SCHEMA, PAYABLES.required),
    "receivables": ("ar_data.csv", RECEIVABLES_SCHEMA, RECEIVABLES.required),
    "fx_quotes": ("fx_rates.csv", FX_QUOTES_SCHEMA, FX_REQUIRED),
}
BROKEN = "_broken_record"
# Stands for a missing value while a file is parsed; a control character keeps it apart from real text.
MISSING = "\u0001missing"


def require_files(spark: SparkSession, folder: str) -> None:
    """Raises an error that names every extract that ``folder`` lacks."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = {name: spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, name)) for name, _, _ in EXTRACTS.values()}
    missing = [name for name, path in paths.items() if not path.getFileSystem(conf).exists(path)]
    if missing:
        raise FileNotFoundError(f"{folder} lacks {', '.join(missing)}")


def _typed(name: str, kind: T.DataType) -> F.Column:
    """The text column ``name`` as ``kind``, or null where it is no such value."""
    text = F.col(name)
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast(kind))
    if isinstance(kind, T.DecimalType):
        # An amount with more decimals than the column holds is refused, not rounded.
        exact = text.try_cast(T.DecimalType(38, 18))
        return F.when(exact == text.try_cast(kind), text.try_cast(kind))
    return text.try_cast(kind)


def read_extract(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The readable records of one extract with the table's types, and the rejected ones.

    A record is rejected if it holds a value that is not of its column's type, or more or
    fewer values than the header; ``file``, ``reason`` and ``record`` (JSON) describe it.
    """
    name, schema, required = EXTRACTS[table]
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("nullValue", MISSING).option("emptyValue", ""))
    path = os.path.join(folder, name)
    header = reader.csv(path)
    require_columns(header, required, name)
    texts = T.StructType([*header.schema.fields, T.StructField(BROKEN, T.StringType())])
    records = reader.option("enforceSchema", False).option("columnNameOfCorruptRecord", BROKEN).schema(texts).csv(path)

    fields = [f for f in schema.fields if f.name in header.columns]
    wrong = [F.when(F.col(f.name).isNotNull() & _typed(f.name, f.dataType).isNull(),
                    F.concat(F.lit(f"{f.name} is not a {f.dataType.simpleString()}: "), F.col(f.name))) for f in fields]
    uneven = F.when(F.col(BROKEN).isNotNull(), "the values do not match the header")
    judged = records.withColumn("_reason", F.nullif(F.concat_ws("; ", uneven, *wrong), F.lit("")))
    accepted = judged.where("_reason IS NULL").select(*[_typed(f.name, f.dataType).alias(f.name) for f in fields])
    rejected = judged.where("_reason IS NOT NULL").select(
        F.lit(name).alias("file"), F.col("_reason").alias("reason"), F.to_json(F.struct(*header.columns)).alias("record"))
    return accepted, rejected
