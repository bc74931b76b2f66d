"""Backtests against reference SQL that rebuilds every past ledger."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import duck, rows_equal
from tresorium.plans import backtest_jobs as J
from tresorium.plans import backtest_sql as Q


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_timing_forecasts_match_rebuilt_ledgers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_equal(J.timing_forecast_backtest(spark, data_dir), duck(data_dir, Q.TIMING_FORECAST_BACKTEST_SQL), rel=1e-7)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restatements_match_rebuilt_ledgers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_equal(J.balance_restatements(spark, data_dir), duck(data_dir, Q.BALANCE_RESTATEMENTS_SQL))


def test_strategies_match_invoices_replayed_alone(spark, sf001):
    got = J.strategy_backtest(spark, sf001).persist()
    rows_equal(got.where("scenario != 'ai_optimized'"), duck(sf001, Q.STRATEGY_BACKTEST_SQL), places=2, rel=1e-6)
    sizes = got.groupBy("month").agg(F.count_distinct("payments", "total_usd").alias("different"), F.count("*").alias("n")).collect()
    assert sizes and {r.n for r in sizes} == {5}
    assert got.where("scenario = 'ai_optimized' and capital_cost_usd != 0").count() > 0


def test_later_quotes_change_no_past_recommendation(spark, sf001, tmp_path):
    cut = dt.date(2023, 3, 1)
    for name in ("payables", "receivables", "fx_quotes"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        if name == "fx_quotes":
            table = table.withColumn("rate", F.when(F.col("date") <= cut, F.col("rate")).otherwise(F.col("rate") * 3))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    delays = []
    for folder in (sf001, str(tmp_path)):
        ap = J.written_ap(spark, folder).where(F.col("due_date").between(dt.date(2023, 1, 1), dt.date(2023, 4, 30)))
        found = J.past_recommendations(spark, folder, ap).join(ap, "invoice_id")
        delays.append({r.invoice_id: (r.due_date, r.opt_delay) for r in found.collect()})
    before, after = delays
    early = {i for i, (due, _) in before.items() if due < dt.date(2023, 4, 1)}
    assert early and all(before[i] == after[i] for i in early)
    assert before != after
