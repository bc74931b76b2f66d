"""What-if jobs against their reference SQL on DuckDB, plus hand-worked cases."""

import datetime as dt
from decimal import Decimal

import pytest
from support import duck, rows_equal

from tresorium.plans import scenario_jobs as J
from tresorium.plans import scenario_sql as Q

CASES = {
    "optimized_schedule": Q.OPTIMIZED_SCHEDULE_SQL,
    "scenario_schedule": Q.SCENARIO_SCHEDULE_SQL,
    "scenario_fx_effect": Q.SCENARIO_FX_EFFECT_SQL,
    "scenario_capital_cost": Q.SCENARIO_CAPITAL_COST_SQL,
    "scenario_netting": Q.SCENARIO_NETTING_SQL,
    "scenario_risk": Q.SCENARIO_RISK_SQL,
    "scenario_confidence": Q.SCENARIO_CONFIDENCE_SQL,
    "scenario_cash_flow": Q.SCENARIO_CASH_FLOW_SQL,
    "scenario_advice": Q.SCENARIO_ADVICE_SQL,
    "best_scenarios": Q.BEST_SCENARIOS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    rows_equal(getattr(J, name)(spark, data_dir), duck(data_dir, CASES[name]))


SCENARIO_COLS = ("name string, description string, payment_strategy string, fx_hedging_level double, "
                 "time_horizon_days int, risk_tolerance double")


def _one_invoice(spark):
    # A made-up invoice and scenarios, including one with a strategy nobody knows.
    inv = spark.createDataFrame(
        [("AP-1", "EUR", Decimal("7300.00"), dt.date(2024, 7, 10), None, None, 0.5, 0.0)],
        "invoice_id string, currency string, amount decimal(18,2), due_date date, lag int, opt_delay int, "
        "opt_conf double, opt_fx double")
    sc = spark.createDataFrame([("conservative_delay", None, "delay_all", 0.8, 90, 0.3),
                                ("tiny_early", None, "pay_early", 0.5, 45, 0.9),
                                ("mystery", None, "defer_random", 0.4, 90, 0.5)], SCENARIO_COLS)
    ar = spark.createDataFrame([], "currency string, expected_payment_date date, amount decimal(18,2)")
    return inv, sc, ar


def test_conservative_delay_hand_case(spark):
    from tresorium.operators import scenarios as S
    inv, sc, ar = _one_invoice(spark)
    rows = {r.scenario: r for r in S.with_cash_defaults(S.metrics(inv, sc, ar)).collect()}
    r = rows["conservative_delay"]
    assert r.avg_delay == 9
    assert r.fx_savings_pct == pytest.approx(-80) and r.unhedged_fx_change_pct == pytest.approx(0)
    assert r.working_capital_cost == pytest.approx(9.0)
    assert r.netting_efficiency == 30 and r.risk_exposure == pytest.approx(5)
    assert r.confidence_score == pytest.approx(0.65)
    assert rows["tiny_early"].avg_delay == 0


def test_unknown_and_empty_scenarios_get_zero_rows(spark):
    from tresorium.operators import scenarios as S
    inv, sc, ar = _one_invoice(spark)
    empty = inv.limit(0)
    cmp = {r.scenario: r for r in S.comparison(S.with_cash_defaults(S.metrics(empty, sc, ar)), sc).collect()}
    assert cmp["mystery"].error == "unknown_strategy"
    assert cmp["conservative_delay"].error == "no_payments"
    assert all(r.payments == 0 and r.risk_exposure == 0 and r.cash_flow_volatility == 0 for r in cmp.values())
