"""Packaged FX series jobs: as-of lookups, calendar, backtest, features and stand-in forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.operators import fx_series as X
from tresorium.operators import ledger as L
from tresorium.operators import netting as N
from tresorium.plans.inputs import REPORT_DATE, current_ap, current_ar, fx, raw, written_ap, written_ar
from tresorium.session import checkpointed

FEATURE_HORIZON = 7


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily calendar, written once for the job's several uses (it is small and fixed in size)."""
    return checkpointed(X.daily_calendar(fx(spark, data_dir)))


def fx_rate_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    req = raw(spark, data_dir, "forecast_requests").select("request_id", "currency_pair", "prediction_date")
    return X.rate_asof(req, fx(spark, data_dir)).select(
        "request_id", "currency_pair", "prediction_date", "rate_date", "rate")


def fx_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar(spark, data_dir).select("currency_pair", "date", "rate", "volatility_30d", "is_quoted")


def fx_momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.momentum_backtest(calendar(spark, data_dir), FEATURE_HORIZON)


def fx_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.features(calendar(spark, data_dir), FEATURE_HORIZON)


def training_set(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                 horizon: int = FEATURE_HORIZON) -> DataFrame:
    cal = calendar(spark, data_dir)
    keys = cal.select("currency_pair").distinct().select(
        "currency_pair", F.lit(as_of).alias("as_of"), F.lit(horizon).alias("horizon"))
    return X.training_sets(X.feature_columns(cal), cal, keys)


def fx_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(spark, data_dir).select("currency_pair", "date", "split", "scaled", "target")


def _requests(spark, data_dir):
    return raw(spark, data_dir, "forecast_requests")


def fx_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.drift_bands(_requests(spark, data_dir), calendar(spark, data_dir))


def fx_forecast_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.drift_confidence(_requests(spark, data_dir), calendar(spark, data_dir))


def fx_delay_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.drift_delay_signal(_requests(spark, data_dir), calendar(spark, data_dir))


def payables_usd_equivalent(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.usd_equivalent(current_ap(spark, data_dir), raw(spark, data_dir, "fx_quotes"), fx(spark, data_dir))


def portfolio_overview(spark: SparkSession, data_dir: str, pair: str = "USD/EUR") -> DataFrame:
    """One-row dashboard: ledger totals, net position, upcoming payments, hit rate, netting efficiency."""
    ap, ar = written_ap(spark, data_dir), written_ar(spark, data_dir)
    a = ap.agg(F.count(F.lit(1)).alias("ap_count"), F.sum("amount").cast("decimal(28,2)").alias("ap_total"))
    r = ar.agg(F.count(F.lit(1)).alias("ar_count"), F.sum("amount").cast("decimal(28,2)").alias("ar_total"))
    up = L.upcoming_payments(ap, REPORT_DATE, 30).agg(
        F.count(F.lit(1)).alias("upcoming_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("upcoming_total"))
    hit = X.momentum_backtest(calendar(spark, data_dir), FEATURE_HORIZON).filter(
        (F.col("currency_pair") == pair) & F.col("hit_rate").isNotNull()).agg(F.max("hit_rate").alias("_h"))
    flows = L.cash_flows(ap, ar, REPORT_DATE, 30)
    eff = N.netting_summary(N.netting_by_bucket(N.netting_by_currency(flows, REPORT_DATE, 30), REPORT_DATE, 30)) \
        .select(F.col("efficiency").alias("netting_efficiency"))
    one = a.crossJoin(r).crossJoin(up).crossJoin(hit).crossJoin(eff)
    zero = F.lit(0).cast("decimal(28,2)")
    net = (F.coalesce("ar_total", zero) - F.coalesce("ap_total", zero)).cast("decimal(29,2)")
    return one.select(
        "ap_count", F.coalesce("ap_total", zero).alias("ap_total"), "ar_count",
        F.coalesce("ar_total", zero).alias("ar_total"), net.alias("net_position"),
        F.when(F.col("ap_count") == 0, None).otherwise(F.lit(100.0) * net.cast("double") / F.col("ap_count"))
        .alias("net_per_payable"),
        "upcoming_count", "upcoming_total",
        F.coalesce("_h", F.lit(0.5)).alias("fx_hit_rate"), "netting_efficiency")


def receivables_usd_equivalent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current receivable in US dollars at the latest rate on or before its issue date."""
    return X.usd_equivalent(current_ar(spark, data_dir), raw(spark, data_dir, "fx_quotes"), fx(spark, data_dir))


def open_fx_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open payables and receivables per currency, netted and valued in US dollars at the report date."""
    return X.open_exposure(current_ap(spark, data_dir), current_ar(spark, data_dir),
                           raw(spark, data_dir, "fx_quotes"), fx(spark, data_dir), REPORT_DATE)
