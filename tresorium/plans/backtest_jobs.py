"""Packaged looks back: what forecasts and payment strategies were worth, and how reported balances changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.operators import fx_series as X
from tresorium.operators import scenarios as S
from tresorium.operators.ledger_history import restated_balances, timing_backtest
from tresorium.plans.forecast_jobs import curves_at
from tresorium.plans.fx_jobs import calendar
from tresorium.plans.inputs import fx, raw, written_ap
from tresorium.plans.recommend_jobs import scored_options
from tresorium.plans.scenario_jobs import invoice_requests
from tresorium.session import output_path
from tresorium.sources.ledgers import PAYABLES, RECEIVABLES, write_table


def timing_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and collection forecasts of every past month start against the dates on which money moved."""
    return timing_backtest(raw(spark, data_dir, "payables"), PAYABLES).unionByName(
        timing_backtest(raw(spark, data_dir, "receivables"), RECEIVABLES))


def preset_scenarios(spark: SparkSession) -> DataFrame:
    """The ready-made payment strategies, written as a table like ``scenarios``."""
    return write_table(spark.createDataFrame(list(S.PRESETS), S.SCENARIO_SCHEMA), output_path(spark, "preset_scenarios"))


def past_recommendations(spark: SparkSession, data_dir: str, ap: DataFrame) -> DataFrame:
    """Every payable with its ``lag`` and the delay recommended on the first day of the month it was due in.

    All months are scored in one job.  The exchange-rate forecasts of a month are fitted to
    quotes up to its first day.
    """
    # The lag goes through scoring with its payable, which saves joining the ledger again.
    requests = invoice_requests(ap, F.col("payment_lag_days").alias("lag")).withColumn("as_of", F.trunc("due_date", "month"))
    pairs = X.usd_pair_map(raw(spark, data_dir, "fx_quotes")).select(F.col("fx_pair").alias("currency_pair"))
    months = ap.select(F.trunc("due_date", "month").alias("as_of")).distinct()
    # A handful of pairs for each month of the ledger.
    curve = curves_at(months.crossJoin(F.broadcast(pairs)), calendar(spark, data_dir))
    scored = scored_options(spark, data_dir, requests, curve, "as_of", ap)
    return scored.where("rank = 1").select(
        "invoice_id", F.col("c").alias("currency"), "amount", "due_date", "lag", F.col("delay").alias("opt_delay"))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each ready-made payment strategy would have saved or cost, month by month, at the rates that really held."""
    invoices = past_recommendations(spark, data_dir, written_ap(spark, data_dir))
    quotes, clean = raw(spark, data_dir, "fx_quotes"), fx(spark, data_dir)
    return S.replay(invoices, preset_scenarios(spark), lambda days: X.usd_factors(days, quotes, clean))


def balance_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the open balances reported at past month ends differ from what is known today, and why."""
    return restated_balances(raw(spark, data_dir, "payables"), PAYABLES).unionByName(
        restated_balances(raw(spark, data_dir, "receivables"), RECEIVABLES))
