"""FX series jobs against their reference SQL on DuckDB, plus hand-worked cases."""

import datetime as dt

import pytest
from support import duck, rows_equal

from tresorium.plans import fx_jobs as J
from tresorium.plans import fx_sql as Q

CASES = {
    "fx_daily_calendar": Q.FX_DAILY_CALENDAR_SQL,
    "fx_rate_asof": Q.FX_RATE_ASOF_SQL,
    "fx_momentum_backtest": Q.FX_MOMENTUM_BACKTEST_SQL,
    "fx_features": Q.FX_FEATURES_SQL,
    "fx_training_set": Q.FX_TRAINING_SET_SQL,
    "fx_forecast_bands": Q.FX_FORECAST_BANDS_SQL,
    "fx_forecast_confidence": Q.FX_FORECAST_CONFIDENCE_SQL,
    "fx_delay_signal": Q.FX_DELAY_SIGNAL_SQL,
    "payables_usd_equivalent": Q.PAYABLES_USD_EQUIVALENT_SQL,
    "portfolio_overview": Q.PORTFOLIO_OVERVIEW_SQL,
    "receivables_usd_equivalent": Q.RECEIVABLES_USD_EQUIVALENT_SQL,
    "open_fx_exposure": Q.OPEN_FX_EXPOSURE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    rows_equal(getattr(J, name)(spark, data_dir), duck(data_dir, CASES[name]), places=6)


def _series(spark, days, start=dt.date(2023, 1, 2), step=1):
    from tresorium.sources.ledgers import clean_fx
    rows = [(start + dt.timedelta(days=d), "USD/EUR", 1.0 + 0.001 * ((d * 7) % 11), None) for d in range(0, days, step)]
    return clean_fx(spark.createDataFrame(rows, "date date, currency_pair string, rate double, timestamp string"))


def test_asof_weekend_and_before_first_quote(spark):
    from tresorium.operators.fx_series import rate_asof
    from tresorium.sources.ledgers import clean_fx
    quotes = spark.createDataFrame(
        [(dt.date(2024, 1, 5), "USD/EUR", 0.9, None), (dt.date(2024, 1, 8), "USD/EUR", 0.8, None)],
        "date date, currency_pair string, rate double, timestamp string")
    req = spark.createDataFrame([(1, "USD/EUR", dt.date(2024, 1, 7)), (2, "USD/EUR", dt.date(2024, 1, 4)),
                                 (3, "EUR/USD", dt.date(2024, 1, 7))],
                                "request_id long, currency_pair string, prediction_date date")
    got = {r.request_id: (r.rate_date, r.rate) for r in rate_asof(req, clean_fx(quotes)).collect()}
    assert got == {1: (dt.date(2024, 1, 5), 0.9), 2: (None, None), 3: (None, None)}


def test_backtest_and_feature_counts(spark):
    from pyspark.sql import functions as F

    from tresorium.operators.fx_series import daily_calendar, features, momentum_backtest
    cal = daily_calendar(_series(spark, 365))
    bt = momentum_backtest(cal, 7).collect()[0]
    assert bt.trials == 328
    f = features(cal, 7)
    assert f.count() == 335
    assert f.filter(F.col("target").isNull()).count() == 7


def test_drift_band_hand_case(spark):
    from pyspark.sql import functions as F

    from tresorium.operators.fx_series import adjusted_volatility, forecast_confidence
    row = spark.range(1).select(
        adjusted_volatility(F.lit(0.01), F.lit(30)).alias("v")).select(
        "v", (F.lit(1.0) - 1.96 * F.col("v")).alias("lo"), (F.lit(1.0) + 1.96 * F.col("v")).alias("hi"),
        forecast_confidence(F.lit(0.02), F.col("v")).alias("c")).collect()[0]
    assert (row.lo, row.hi) == pytest.approx((0.9804, 1.0196))
    assert row.c == pytest.approx(0.68)


def test_hedges_limit_the_loss(spark):
    from tresorium.operators.fx_series import hedges
    # Long euros lose when EUR/USD falls; short yen lose when a dollar buys fewer yen.
    rows = [("EUR", 1000.0, "EUR/USD", False, 1.0, 0.96, 1.1), ("JPY", -1000.0, "USD/JPY", True, 100.0, 80.0, 120.0),
            ("GBP", 0.0, "GBP/USD", False, 1.0, 0.9, 1.1), ("CHF", 50.0, "CHF/USD", False, 1.0, 0.996, 1.1),
            ("SEK", 50.0, None, None, None, None, None)]
    exposures = spark.createDataFrame(rows, "currency string, net_exposure double, fx_pair string, inverse boolean, "
                                            "current_rate double, lower_bound double, upper_bound double")
    got = {r.currency: (r.loss_pct, r.hedge_ratio, r.hedge_amount) for r in hedges(exposures, 0.5).collect()}
    assert got["EUR"] == pytest.approx((4.0, 0.875, 875.0))
    assert got["JPY"] == pytest.approx((25.0, 0.98, -980.0))
    assert got["GBP"] == (0.0, 0.0, 0.0)
    assert got["CHF"] == pytest.approx((0.4, 0.0, 0.0))
    assert got["SEK"] == (None, None, None)
