"""Packaged what-if jobs over the payables due in the next 90 days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.operators import behavior as B
from tresorium.operators import scenarios as S
from tresorium.plans.inputs import REPORT_DATE, current_ar, raw, written_ap
from tresorium.plans.recommend_jobs import scored_options
from tresorium.session import checkpointed, output_path
from tresorium.sources.sinks import write_csv

HORIZON = 90


def horizon_payables(ap: DataFrame, as_of: dt.date = REPORT_DATE, days: int = HORIZON) -> DataFrame:
    return B.in_horizon(ap, "due_date", as_of, days)


def invoice_requests(ap_horizon: DataFrame, *more: Column) -> DataFrame:
    """Horizon invoices as payment requests with the default options, keyed by invoice; ``more`` columns are kept."""
    return ap_horizon.select(
        F.col("invoice_id").alias("request_id"), "invoice_id", "vendor", "amount", F.col("currency").alias("c"),
        "due_date", F.lit(None).cast("array<date>").alias("payment_options"), *more)


def optimized_rows(spark: SparkSession, data_dir: str, ap: DataFrame, curve: DataFrame | None = None) -> DataFrame:
    scored = scored_options(spark, data_dir, invoice_requests(horizon_payables(ap)), curve, ap=ap)
    return S.optimized_from_best(scored.filter(F.col("rank") == 1))


def optimized_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return optimized_rows(spark, data_dir, written_ap(spark, data_dir))


def _inputs(spark, data_dir, curve=None):
    # Every scenario metric aggregates these invoices; they are scored once.
    ap = written_ap(spark, data_dir)
    inv = checkpointed(S.horizon_invoices(horizon_payables(ap), optimized_rows(spark, data_dir, ap, curve)))
    return inv, raw(spark, data_dir, "scenarios"), current_ar(spark, data_dir)


def scenario_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, sc, _ = _inputs(spark, data_dir)
    return S.schedule(inv, sc)


def scenario_metrics(spark: SparkSession, data_dir: str, curve: DataFrame | None = None) -> DataFrame:
    inv, sc, ar = _inputs(spark, data_dir, curve)
    return S.with_cash_defaults(S.metrics(inv, sc, ar))


def scenario_fx_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_metrics(spark, data_dir).select("scenario", "fx_savings_pct", "unhedged_fx_change_pct")


def scenario_capital_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_metrics(spark, data_dir).select("scenario", "working_capital_cost")


def scenario_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_metrics(spark, data_dir).select("scenario", "netting_efficiency", "measured_netting_pct")


def scenario_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_metrics(spark, data_dir).select(
        "scenario", F.coalesce("avg_delay", F.lit(0.0)).alias("mean_delay"), "currencies", "risk_exposure") \
        .withColumn("mean_delay", F.when(F.col("currencies") == 0, F.lit(0.0)).otherwise(F.col("mean_delay")))


def scenario_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_metrics(spark, data_dir).select("scenario", "confidence_score")


def scenario_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_metrics(spark, data_dir).select(
        "scenario", F.col("total_amount").alias("total_outflow"), "peak_weekly_outflow", "cash_flow_volatility",
        "weeks_covered")


def standin_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.comparison(scenario_metrics(spark, data_dir), raw(spark, data_dir, "scenarios"))


def scenario_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.advice(standin_comparison(spark, data_dir))


def best_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.best(standin_comparison(spark, data_dir))


def write_report(report: DataFrame) -> DataFrame:
    spark = report.sparkSession
    return write_csv(report, output_path(spark, "scenario_report"))
