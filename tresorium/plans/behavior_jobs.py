"""Packaged behaviour jobs: profiles, patterns, trends, insights and timing forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.functions.columns import norm_currency
from tresorium.operators import behavior as B
from tresorium.plans.inputs import REPORT_DATE, current_ap, current_ar, raw, written_ap, written_ar
from tresorium.sources.ledgers import PAYABLES, RECEIVABLES, LedgerSpec

PORTFOLIO_HORIZON = 90


def _profiles(ledger: DataFrame, spec: LedgerSpec) -> DataFrame:
    return B.profiles(B.lag_sums(ledger, spec), spec)


def payment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.profile_output(_profiles(current_ap(spark, data_dir), PAYABLES), PAYABLES)


def collection_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.profile_output(_profiles(current_ar(spark, data_dir), RECEIVABLES), RECEIVABLES)


def _of_both_ledgers(spark: SparkSession, data_dir: str, report) -> DataFrame:
    """``report(days, profiles, spec)`` for payables and receivables; each ledger is read once."""
    parts = []
    for ledger, spec in ((current_ap(spark, data_dir), PAYABLES), (current_ar(spark, data_dir), RECEIVABLES)):
        days = B.payment_days(ledger, spec)
        parts.append(report(days, B.profiles(days, spec), spec))
    return parts[0].unionByName(parts[1])


def monthly_lag_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_both_ledgers(spark, data_dir, lambda days, prof, spec: B.monthly_patterns(days, spec, prof))


def behavior_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_both_ledgers(spark, data_dir, lambda days, prof, spec: B.trends(days, spec, prof))


def behavior_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _of_both_ledgers(spark, data_dir, lambda days, prof, spec: B.insights(prof, B.trends(days, spec, prof), spec))


def payment_forecast_rows(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    prof = _profiles(current_ap(spark, data_dir), PAYABLES)
    req = raw(spark, data_dir, "payment_requests").select(
        "request_id", "vendor", norm_currency("currency").alias("c"), "due_date")
    items = B.attach_profile(req, prof, "vendor", "c", "vendor")
    return B.timing_forecast(items, "due_date", as_of, "payment")


def payment_timing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_forecast_rows(spark, data_dir).select(
        "request_id", "profile_level", "expected_payment_at", "lower_80", "upper_80", "lower_95", "upper_95",
        "early_probability", "predictability", "days_to_payment")


def collection_forecast_rows(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    ar = written_ar(spark, data_dir)
    prof = _profiles(ar, RECEIVABLES)
    open_ar = ar.filter(F.col("actual_payment_date").isNull()).select(
        "invoice_id", "customer", "currency", "amount", "expected_payment_date")
    items = B.attach_profile(open_ar, prof, "customer", "currency", "customer")
    return B.timing_forecast(items, "expected_payment_date", as_of, "collection")


def collection_timing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return collection_forecast_rows(spark, data_dir).select(
        "invoice_id", "profile_level", "expected_collection_at", "lower_80", "upper_80", "lower_95", "upper_95",
        "early_probability", "predictability", "days_to_collection")


def cash_flow_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    pay = payment_forecast_rows(spark, data_dir).select(
        F.lit("payment").alias("side"), F.col("request_id").cast("string").alias("id"),
        F.col("days_to_payment").alias("days"), "predictability")
    col = collection_forecast_rows(spark, data_dir).select(
        F.lit("collection").alias("side"), F.col("invoice_id").alias("id"),
        F.col("days_to_collection").alias("days"), "predictability")
    both = pay.unionByName(col)
    win = B.window_of(F.col("days"))
    return both.select("side", "id", "days", win.alias("window"),
                       B.window_advice(win, F.col("predictability")).alias("advice"))


def portfolio_payment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    ap = written_ap(spark, data_dir)
    prof = _profiles(ap, PAYABLES)
    inv = B.in_horizon(ap, "due_date", REPORT_DATE, PORTFOLIO_HORIZON).select(
        "invoice_id", "vendor", "currency", "due_date", "amount")
    items = B.timing_forecast(B.attach_profile(inv, prof, "vendor", "currency", "vendor"), "due_date",
                              REPORT_DATE, "payment")
    return B.portfolio_forecast(items, "payment", "vendor", "top_vendors")


def portfolio_collection_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    ar = written_ar(spark, data_dir)
    prof = _profiles(ar, RECEIVABLES)
    inv = B.in_horizon(ar, "expected_payment_date", REPORT_DATE, PORTFOLIO_HORIZON).select(
        "invoice_id", "customer", "currency", "expected_payment_date", "amount")
    items = B.timing_forecast(B.attach_profile(inv, prof, "customer", "currency", "customer"),
                              "expected_payment_date", REPORT_DATE, "collection")
    return B.portfolio_forecast(items, "collection", "customer", "top_customers")
