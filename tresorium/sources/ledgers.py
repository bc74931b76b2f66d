"""Current ledgers and the clean FX rate table.

The raw extracts carry every exported version of an invoice.  The *current*
ledger keeps, per ``invoice_id``, the version with the latest ``recorded_at``.
The reduction is a per-invoice ``row_number`` with a group limit, so each map
task forwards at most one version per invoice to the shuffle.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tresorium.functions.columns import norm_currency


class MissingColumnsError(ValueError):
    """Raised when an extract lacks required columns; names them all."""


@dataclass(frozen=True)
class LedgerSpec:
    """Column names that differ between payables and receivables."""

    name: str
    party: str
    target_date: str
    lag: str
    early: str
    late: str
    days_to: str
    predictability_scale: float
    late_threshold: float
    all_parties: str

    @property
    def required(self) -> list[str]:
        return ["invoice_id", self.party, "issue_date", self.target_date, "amount", "currency", "actual_payment_date"]

    @property
    def base_columns(self) -> list[str]:
        return self.required + ["recorded_at"]


PAYABLES = LedgerSpec(
    name="payables", party="vendor", target_date="due_date", lag="payment_lag_days",
    early="is_early_payment", late="is_late_payment", days_to="days_to_due",
    predictability_scale=30.0, late_threshold=5.0, all_parties="all_vendors",
)
RECEIVABLES = LedgerSpec(
    name="receivables", party="customer", target_date="expected_payment_date", lag="collection_lag_days",
    early="is_early_collection", late="is_late_collection", days_to="days_to_expected",
    predictability_scale=45.0, late_threshold=7.0, all_parties="all_customers",
)

FX_REQUIRED = ["date", "currency_pair", "rate"]


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")


def latest_versions(raw: DataFrame, spec: LedgerSpec) -> DataFrame:
    """One row per invoice: the version with the greatest ``recorded_at``.

    Versions equal in ``(invoice_id, recorded_at)`` are exact copies, so any
    of them is the latest version.  ``row_number() = 1`` per invoice is
    planned with a group limit before the shuffle (each map task keeps one
    version per invoice), and the remaining sort is per invoice, never per
    skewed key.  Currency is normalised.
    """
    require_columns(raw, spec.required, spec.name)
    rec = F.col("recorded_at") if "recorded_at" in raw.columns else F.lit(None).cast("timestamp")
    others = [c for c in spec.required if c != "invoice_id"]
    w = Window.partitionBy("invoice_id").orderBy(F.col("recorded_at").desc())
    latest = (
        raw.select("invoice_id", rec.alias("recorded_at"), *others)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
    )
    return latest.select(
        *[norm_currency(c).alias(c) if c == "currency" else F.col(c) for c in spec.base_columns])


def with_timing(ledger: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Adds lag, early/late flags and days from issue to the target date."""
    lag = F.datediff("actual_payment_date", spec.target_date)
    return ledger.withColumns({
        spec.lag: lag,
        spec.early: F.coalesce(lag < 0, F.lit(False)),
        spec.late: F.coalesce(lag > 0, F.lit(False)),
        spec.days_to: F.datediff(spec.target_date, "issue_date"),
    })


def current_ledger(raw: DataFrame, spec: LedgerSpec) -> DataFrame:
    """The current ledger (latest version per invoice) with timing columns."""
    return with_timing(latest_versions(raw, spec), spec)


def current_payables(raw: DataFrame) -> DataFrame:
    return current_ledger(raw, PAYABLES)


def current_receivables(raw: DataFrame) -> DataFrame:
    return current_ledger(raw, RECEIVABLES)


def clean_fx(raw: DataFrame) -> DataFrame:
    """Clean daily FX: one row per pair and date, forward-filled rate, legs, returns, volatility.

    ``daily_return`` is the change against the previous row of the pair, and
    ``volatility_30d`` the sample standard deviation of the last 30 returns,
    defined only when all 30 exist.  The series is small and fixed in size
    (one row per pair and quoted day), so a window partitioned by pair is cheap.
    """
    require_columns(raw, FX_REQUIRED, "fx_quotes")
    quotes = raw.groupBy("currency_pair", "date").agg(F.max("rate").alias("quoted"))
    return fx_derived(quotes)


def fx_derived(quotes: DataFrame) -> DataFrame:
    """Derived FX columns from unique ``(currency_pair, date, quoted)`` rows."""
    w = Window.partitionBy("currency_pair").orderBy("date")
    filled = F.last("quoted", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    with_rate = quotes.withColumn("rate", filled)
    ret = F.try_divide(F.col("rate"), F.lag("rate").over(w)) - F.lit(1.0)
    with_ret = with_rate.withColumn("daily_return", ret)
    frame = w.rowsBetween(-29, 0)
    vol = F.when(F.count("daily_return").over(frame) == 30, F.stddev_samp("daily_return").over(frame))
    pair = F.col("currency_pair")
    return with_ret.select(
        "currency_pair",
        "date",
        "rate",
        F.substring_index(pair, "/", 1).alias("base_currency"),
        F.when(F.instr(pair, "/") > 0, F.expr("substring(currency_pair, instr(currency_pair, '/') + 1)"))
        .alias("quote_currency"),
        "daily_return",
        vol.alias("volatility_30d"),
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


#: Groups of a grouped table.  More of them let more tasks read it at once, and cost more files.
GROUPS = 64


def write_grouped_table(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Like :func:`write_table`, with the rows dealt to groups by ``keys``: joins and windows by these keys need no shuffle."""
    name = f"grouped_{uuid.uuid4().hex}"
    df.write.format("parquet").mode("errorifexists").bucketBy(GROUPS, *keys).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name).select(*df.columns)
