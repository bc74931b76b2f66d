"""Ledger, loading and netting jobs against their reference SQL on DuckDB."""

import pytest
from support import duck, rows_equal

from tresorium.plans import ledger_jobs as J
from tresorium.plans import ledger_sql as Q

CASES = {
    "load_payables": Q.LOAD_PAYABLES_SQL,
    "load_receivables": Q.LOAD_RECEIVABLES_SQL,
    "load_fx_rates": Q.LOAD_FX_RATES_SQL,
    "currency_pairs": Q.CURRENCY_PAIRS_SQL,
    "upcoming_payments": Q.UPCOMING_PAYMENTS_SQL,
    "expected_receipts": Q.EXPECTED_RECEIPTS_SQL,
    "payables_in_period": Q.PAYABLES_IN_PERIOD_SQL,
    "cash_flows": Q.CASH_FLOWS_SQL,
    "payables_summary": Q.PAYABLES_SUMMARY_SQL,
    "receivables_summary": Q.RECEIVABLES_SUMMARY_SQL,
    "currency_mix": Q.CURRENCY_MIX_SQL,
    "top_counterparties": Q.TOP_COUNTERPARTIES_SQL,
    "weekly_cash_timeline": Q.WEEKLY_CASH_TIMELINE_SQL,
    "netting_by_currency": Q.NETTING_BY_CURRENCY_SQL,
    "netting_by_bucket": Q.NETTING_BY_BUCKET_SQL,
    "netting_summary": Q.NETTING_SUMMARY_SQL,
    "netting_latest_bucket": Q.NETTING_LATEST_BUCKET_SQL,
    "same_day_offsets": Q.SAME_DAY_OFFSETS_SQL,
    "same_day_offset_summary": Q.SAME_DAY_OFFSET_SUMMARY_SQL,
    "delay_netting_effect": Q.DELAY_NETTING_EFFECT_SQL,
    "delay_netting_summary": Q.DELAY_NETTING_SUMMARY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    rows_equal(getattr(J, name)(spark, data_dir), duck(data_dir, CASES[name]))


def test_missing_columns_are_named(spark, sf001):
    from tresorium.sources.ledgers import MissingColumnsError, current_payables
    raw = spark.read.parquet(f"{sf001}/payables.parquet").drop("vendor", "currency")
    with pytest.raises(MissingColumnsError, match="vendor, currency"):
        current_payables(raw)


def test_netting_identity(spark, sf001):
    rows = J.netting_by_bucket(spark, sf001).collect()
    assert len(rows) == 5
    for r in rows:
        assert r.gross == 2 * r.offset + r.residual


def test_top_share_bounds(spark, sf001):
    from pyspark.sql import functions as F
    got = {(r.ledger, r.counterparty): r.est_total for r in J.top_counterparties_approx(spark, sf001).collect()}
    ap = J.current_ap(spark, sf001).select(F.lit("payables").alias("l"), F.col("vendor").alias("c"), "amount")
    ar = J.current_ar(spark, sf001).select(F.lit("receivables").alias("l"), F.col("customer").alias("c"), "amount")
    exact = ap.unionByName(ar).groupBy("l", "c").agg(F.sum(F.abs("amount")).cast("double").alias("t"))
    rows = exact.collect()
    tot = {}
    for r in rows:
        tot[r.l] = tot.get(r.l, 0.0) + r.t
    for r in rows:
        key = (r.l, r.c)
        if r.t >= 0.01 * tot[r.l]:
            assert key in got and abs(got[key] - r.t) <= 0.005 * tot[r.l]
        if r.t < 0.005 * tot[r.l]:
            assert key not in got
