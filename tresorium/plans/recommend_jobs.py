"""Packaged recommendation jobs over the payment requests, scored with the stand-in FX curve.

The stand-in curve carries each pair's last 30 days of drift forward from the
as-of date; :mod:`tresorium.plans.forecast_jobs` scores with fitted models
instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.functions.columns import norm_currency
from tresorium.operators import behavior as B
from tresorium.operators import fx_series as X
from tresorium.operators import recommend as R
from tresorium.plans.fx_jobs import calendar
from tresorium.plans.inputs import REPORT_DATE, current_ap, current_ar, raw, written_ap_by_vendor
from tresorium.sources.ledgers import PAYABLES


def vendor_profiles(ap: DataFrame) -> DataFrame:
    """Usable all-currency vendor profiles as ``(vendor, m, s, q)``."""
    prof = B.usable(B.profiles(B.lag_sums(ap, PAYABLES), PAYABLES, groupings=(1,)))
    return prof.select(F.col("party").alias("vendor"), F.col("avg_lag_days").alias("m"),
                       F.col("std_lag_days").alias("s"), F.col("predictability").alias("q"))


def request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw(spark, data_dir, "payment_requests").select(
        "request_id", "invoice_id", "vendor", "amount", norm_currency("currency").alias("c"), "due_date",
        "payment_options")


def scored_options(spark: SparkSession, data_dir: str, requests: DataFrame, curve: DataFrame | None = None,
                   as_of: dt.date | str = REPORT_DATE, ap: DataFrame | None = None) -> DataFrame:
    """Every option of ``requests`` with its four legs, composite and rank; ``ap`` is the payables ledger if it was read already."""
    ap, ar = current_ap(spark, data_dir) if ap is None else ap, current_ar(spark, data_dir)
    if curve is None:
        curve = X.drift_curve(calendar(spark, data_dir), as_of)
    pair_map = X.usd_pair_map(raw(spark, data_dir, "fx_quotes"))
    known = R.with_profiles(requests, vendor_profiles(ap))
    return R.score_options(R.options(known), pair_map, curve, R.receipts_window(ar), None, as_of)


def _scored(spark, data_dir):
    return scored_options(spark, data_dir, request_rows(spark, data_dir))


def payment_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.options(request_rows(spark, data_dir)).select("request_id", "position", "option_date", "delay",
                                                           "is_default")


def option_fx_score(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = X.usd_pair_map(raw(spark, data_dir, "fx_quotes"))
    curve = X.drift_curve(calendar(spark, data_dir), REPORT_DATE)
    return R.fx_leg(R.options(request_rows(spark, data_dir)), pairs, curve, REPORT_DATE).select(
        "request_id", "position", "fx_pair", "horizon", "change_pct", "fx_score", "fx_confidence", "favourable",
        "fx_status")


def option_netting_score(spark: SparkSession, data_dir: str) -> DataFrame:
    opts = R.options(request_rows(spark, data_dir))
    return R.netting_leg(opts, R.receipts_window(current_ar(spark, data_dir))).select(
        "request_id", "position", "receipts", "offset_ratio", "netting_score")


def option_behavior_score(spark: SparkSession, data_dir: str) -> DataFrame:
    opts = R.options(request_rows(spark, data_dir))
    return R.behavior_leg(opts, vendor_profiles(current_ap(spark, data_dir))).select(
        "request_id", "position", "closeness", "behavior_score")


def option_capital_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.capital_leg(R.options(request_rows(spark, data_dir))).select(
        "request_id", "position", "capital_cost", "relative_cost")


BEST_COLUMNS = ["request_id", "invoice_id", "recommendation_id", "payment_date", "delay", "confidence_score",
                "expected_fx_change_pct", "fx_score", "netting_score", "behavior_score", "capital_cost",
                "override_allowed"]


def best_payment_option(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.best_options(_scored(spark, data_dir), REPORT_DATE).select(*BEST_COLUMNS)


def alternative_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.alternatives(_scored(spark, data_dir))


def recommendation_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.explanations(_scored(spark, data_dir))


def similar_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    ap = written_ap_by_vendor(spark, data_dir)
    best = R.best_options(scored_options(spark, data_dir, request_rows(spark, data_dir), ap=ap), REPORT_DATE)
    return R.similar_payments(best, ap)


def payment_rails(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rails(R.best_options(_scored(spark, data_dir), REPORT_DATE))
