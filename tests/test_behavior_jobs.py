"""Behaviour jobs against their reference SQL on DuckDB, plus hand-worked profile cases."""

import datetime as dt
from decimal import Decimal

import pytest
from support import duck, rows_equal

from tresorium.plans import behavior_jobs as J
from tresorium.plans import behavior_sql as Q

CASES = {
    "payment_profiles": Q.PAYMENT_PROFILES_SQL,
    "collection_profiles": Q.COLLECTION_PROFILES_SQL,
    "monthly_lag_patterns": Q.MONTHLY_LAG_PATTERNS_SQL,
    "behavior_trend": Q.BEHAVIOR_TREND_SQL,
    "behavior_insights": Q.BEHAVIOR_INSIGHTS_SQL,
    "payment_timing_forecast": Q.PAYMENT_TIMING_FORECAST_SQL,
    "collection_timing_forecast": Q.COLLECTION_TIMING_FORECAST_SQL,
    "cash_flow_windows": Q.CASH_FLOW_WINDOWS_SQL,
    "portfolio_payment_forecast": Q.PORTFOLIO_PAYMENT_FORECAST_SQL,
    "portfolio_collection_forecast": Q.PORTFOLIO_COLLECTION_FORECAST_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    rows_equal(getattr(J, name)(spark, data_dir), duck(data_dir, CASES[name]))


def _ledger(spark, lags, unpaid=1):
    """A made-up vendor ledger with the given lags in days."""
    from tresorium.sources.ledgers import PAYABLES, with_timing
    due = dt.date(2023, 6, 1)
    rows = [(f"AP-{i}", "Vendor A", dt.date(2023, 5, 1), due, Decimal("100.00"), "EUR",
             due + dt.timedelta(days=lag), dt.datetime(2023, 7, 1)) for i, lag in enumerate(lags)]
    rows += [(f"AP-U{i}", "Vendor A", dt.date(2023, 5, 1), due, Decimal("100.00"), "EUR", None,
              dt.datetime(2023, 7, 1)) for i in range(unpaid)]
    from tresorium.sources.tables import PAYABLES_SCHEMA
    return with_timing(spark.createDataFrame(rows, PAYABLES_SCHEMA), PAYABLES)


def test_profile_hand_case(spark):
    from pyspark.sql import functions as F

    from tresorium.operators.behavior import lag_sums, profile_output, profiles
    from tresorium.sources.ledgers import PAYABLES
    ap = _ledger(spark, [-2] * 4 + [2] + [6] * 4)
    r = profile_output(profiles(lag_sums(ap, PAYABLES), PAYABLES), PAYABLES).filter(
        (F.col("vendor") == "Vendor A") & (F.col("currency") == "EUR")).collect()[0]
    assert r.total_payments == 10 and r.error is None
    assert r.avg_lag_days == pytest.approx(2) and r.std_lag_days == pytest.approx(4)
    assert (r.early_rate, r.late_rate, r.on_time_rate) == pytest.approx((0.4, 0.5, 0.0))
    assert r.consistency == pytest.approx(2) and r.predictability == pytest.approx(13 / 15)


def test_profile_needs_ten_rows(spark):
    from tresorium.operators.behavior import lag_sums, profile_output, profiles
    from tresorium.sources.ledgers import PAYABLES
    ap = _ledger(spark, [-2] * 4 + [2] + [6] * 4, unpaid=0)
    rows = profile_output(profiles(lag_sums(ap, PAYABLES), PAYABLES), PAYABLES).collect()
    assert all(r.error == "insufficient_data" and r.avg_lag_days is None for r in rows)
    assert {r.total_payments for r in rows} == {9}


def test_timing_bands_hand_case(spark):
    from tresorium.operators.behavior import timing_forecast
    items = spark.createDataFrame([(dt.date(2023, 6, 1), 2.0, 4.0, 0.4)], "due_date date, m double, s double, "
                                  "early_rate double")
    r = timing_forecast(items, "due_date", dt.date(2023, 5, 1), "payment").collect()[0]
    assert r.expected_payment_at == dt.datetime(2023, 6, 3)
    assert (r.upper_80 - r.expected_payment_at).total_seconds() == pytest.approx(5.12 * 86400)
    assert (r.expected_payment_at - r.lower_95).total_seconds() == pytest.approx(7.84 * 86400)
    assert r.days_to_payment == 33
