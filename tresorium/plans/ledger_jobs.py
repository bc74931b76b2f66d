"""Packaged ledger, netting and loading jobs.

Each function takes a session and the folder holding the raw extracts and
returns the job's result as a DataFrame.  Jobs that store a table write it
under the session's shared folder and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.operators import ledger as L
from tresorium.operators import netting as N
from tresorium.plans.inputs import REPORT_DATE, current_ap, current_ar, fx, raw
from tresorium.session import output_path
from tresorium.sources.ledgers import write_table

HORIZON = 30


def load_payables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payables ledger with payment timing, written as a table."""
    return write_table(current_ap(spark, data_dir), output_path(spark, "payables_ledger"))


def load_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current receivables ledger with collection timing, written as a table."""
    return write_table(current_ar(spark, data_dir), output_path(spark, "receivables_ledger"))


def load_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily FX rates with legs, returns and volatility, written as a table."""
    return write_table(fx(spark, data_dir), output_path(spark, "fx_rates"))


def currency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct quoted pair texts."""
    return raw(spark, data_dir, "fx_quotes").select("currency_pair").distinct()


def upcoming_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.upcoming_payments(current_ap(spark, data_dir), REPORT_DATE, HORIZON)


def expected_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.expected_receipts(current_ar(spark, data_dir), REPORT_DATE, HORIZON)


def payables_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.payables_in_period(current_ap(spark, data_dir), dt.date(2023, 1, 1), dt.date(2023, 3, 31))


def flows(spark: SparkSession, data_dir: str, days_ahead: int = HORIZON) -> DataFrame:
    return L.cash_flows(current_ap(spark, data_dir), current_ar(spark, data_dir), REPORT_DATE, days_ahead)


def cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows(spark, data_dir)


def payables_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.payables_summary(current_ap(spark, data_dir))


def receivables_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.receivables_summary(current_ar(spark, data_dir))


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.currency_mix(current_ap(spark, data_dir), current_ar(spark, data_dir))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.top_counterparties(current_ap(spark, data_dir), current_ar(spark, data_dir))


def top_counterparties_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.top_counterparties_share(current_ap(spark, data_dir), current_ar(spark, data_dir))


def weekly_cash_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.weekly_cash_timeline(current_ap(spark, data_dir), current_ar(spark, data_dir), REPORT_DATE, HORIZON)


def netting_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.netting_by_currency(flows(spark, data_dir), REPORT_DATE, HORIZON)


def netting_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.netting_by_bucket(netting_by_currency(spark, data_dir), REPORT_DATE, HORIZON)


def netting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Netting summary; also stores the currency and bucket netting tables it rests on."""
    by_ccy = write_table(netting_by_currency(spark, data_dir), output_path(spark, "netting_by_currency"))
    by_bucket = write_table(N.netting_by_bucket(by_ccy, REPORT_DATE, HORIZON), output_path(spark, "netting_by_bucket"))
    return N.netting_summary(by_bucket)


def netting_latest_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.netting_latest_bucket(netting_by_currency(spark, data_dir), HORIZON)


def same_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.same_day_offsets(flows(spark, data_dir))


def same_day_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.same_day_offset_summary(flows(spark, data_dir))


def delay_netting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    ap, ar = current_ap(spark, data_dir), current_ar(spark, data_dir)
    wide = L.cash_flows(ap, ar, REPORT_DATE, HORIZON + 14)
    return N.delay_netting_effect(wide, wide.filter(F.col("expected_date") <= F.lit(REPORT_DATE + dt.timedelta(HORIZON))))


def delay_netting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.delay_netting_summary(delay_netting_effect(spark, data_dir))
