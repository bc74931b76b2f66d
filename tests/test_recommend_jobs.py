"""Recommendation jobs against their reference SQL on DuckDB, plus hand-worked score cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from support import duck, rows_equal

from tresorium.plans import recommend_jobs as J
from tresorium.plans import recommend_sql as Q
from tresorium.sources.ledgers import write_grouped_table

CASES = {
    "payment_options": Q.PAYMENT_OPTIONS_SQL,
    "option_fx_score": Q.OPTION_FX_SCORE_SQL,
    "option_netting_score": Q.OPTION_NETTING_SCORE_SQL,
    "option_behavior_score": Q.OPTION_BEHAVIOR_SCORE_SQL,
    "option_capital_cost": Q.OPTION_CAPITAL_COST_SQL,
    "best_payment_option": Q.BEST_PAYMENT_OPTION_SQL,
    "alternative_options": Q.ALTERNATIVE_OPTIONS_SQL,
    "recommendation_explanations": Q.RECOMMENDATION_EXPLANATIONS_SQL,
    "similar_payments": Q.SIMILAR_PAYMENTS_SQL,
    "payment_rails": Q.PAYMENT_RAILS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    rows_equal(getattr(J, name)(spark, data_dir), duck(data_dir, CASES[name]))


def test_fx_score_hand_cases(spark):
    from tresorium.functions.columns import clamp
    vals = [r[0] for r in spark.createDataFrame([(-0.06,), (0.0,), (0.02,)], "c double").select(
        clamp(F.lit(0.5) - 10 * F.col("c"), 0.0, 1.0)).collect()]
    assert vals == pytest.approx([1.0, 0.5, 0.3])


def test_netting_and_capital_hand_case(spark):
    from tresorium.operators.recommend import capital_leg, netting_leg, receipts_window
    # Made-up receivables: 600 expected three days after the option date, 900 four days after.
    ar = spark.createDataFrame([("EUR", dt.date(2023, 6, 4), Decimal("600.00")),
                                ("EUR", dt.date(2023, 6, 5), Decimal("900.00"))],
                               "currency string, expected_payment_date date, amount decimal(18,2)")
    opts = spark.createDataFrame([(1, 0, "EUR", Decimal("1000.00"), dt.date(2023, 6, 1), 3)],
                                 "request_id long, position int, c string, amount decimal(18,2), option_date date, "
                                 "delay int")
    r = capital_leg(netting_leg(opts, receipts_window(ar))).collect()[0]
    assert r.offset_ratio == pytest.approx(0.6) and r.netting_score == pytest.approx(0.68)
    assert r.capital_cost == pytest.approx(0.9) and r.relative_cost == pytest.approx(0.1)
    composite = 0.4 * 0.5 + 0.3 * r.netting_score + 0.2 * 0.76 + 0.1 * (1 - r.relative_cost)
    assert composite == pytest.approx(0.646)


def test_behavior_hand_case(spark):
    from tresorium.operators.recommend import behavior_leg
    opts = spark.createDataFrame([("Vendor A", 3)], "vendor string, delay int")
    prof = spark.createDataFrame([("Vendor A", 2.0, 4.0, 13 / 15)], "vendor string, m double, s double, q double")
    assert behavior_leg(opts, prof).collect()[0].behavior_score == pytest.approx(0.76)


@pytest.mark.parametrize("base,levels", [(16, 15), (64, 10), (256, 7)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_similar_payments_agree_for_any_ranges(spark, request, monkeypatch, folder, base, levels):
    """The nested amount ranges may have any base; the result must not change."""
    from tresorium.operators import recommend as R
    from tresorium.plans.inputs import REPORT_DATE, current_ap
    data_dir = request.getfixturevalue(folder)
    best = R.best_options(J._scored(spark, data_dir), REPORT_DATE)
    monkeypatch.setattr(R, "RANGE_BASE", base)
    monkeypatch.setattr(R, "RANGE_LEVELS", levels)
    got = R.similar_payments(best, current_ap(spark, data_dir))
    rows_equal(got, duck(data_dir, Q.SIMILAR_PAYMENTS_SQL))


def test_options_stay_in_place_while_they_are_scored(spark):
    from tresorium.operators import recommend as R
    opts = spark.range(5).selectExpr("id AS request_id", "'EUR' AS c", "CAST(10 AS decimal(18,2)) AS amount",
                                     "DATE'2024-07-02' AS option_date", "DATE'2024-07-01' AS as_of")
    pairs = spark.range(1).selectExpr("'EUR' AS currency", "'USD/EUR' AS fx_pair")
    curve = spark.range(1).selectExpr("'USD/EUR' AS currency_pair", "1 AS step", "DATE'2024-07-01' AS as_of", "1.0D AS current_rate",
                                      "1.1D AS predicted_rate", "0.01D AS mean_error", "0.01D AS volatility")
    receipts = spark.range(1).selectExpr("'EUR' AS currency", "DATE'2024-07-02' AS day", "CAST(5 AS decimal(28,2)) AS receipts")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Stands for tables whose size Spark overestimates.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = R.netting_leg(R.fx_leg(opts, pairs, curve, "as_of"), receipts)
        plan = scored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan
    assert {(r["fx_status"], r["offset_ratio"]) for r in scored.collect()} == {("ok", 0.5)}


@pytest.mark.parametrize("first", [2, 3, 40])
def test_similar_payments_beyond_the_first_invoices(spark, monkeypatch, first):
    from tresorium.operators import recommend as R
    monkeypatch.setattr(R, "FIRST_INVOICES", first)
    ap = spark.range(60).selectExpr(
        "'v' AS vendor", "'EUR' AS currency", "format_string('i%02d', id) AS invoice_id", "date_add(DATE'2024-01-01', CAST(id div 2 AS int)) AS due_date",
        "CAST(10 + id % 20 * 10 AS decimal(18,2)) AS amount", "DATE'2024-06-01' AS actual_payment_date", "0 AS payment_lag_days")
    best = spark.createDataFrame([(n, "v", "EUR", n * 10, 0) for n in (1, 5, 13, 27, 38, 60)],
                                 "request_id int, vendor string, c string, amount int, delay int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    got = {}
    for row in R.similar_payments(best, ap).collect():
        got.setdefault(row["request_id"], []).append(row["example_invoice_id"])
    expected = {n: [f"i{k:02d}" for k in range(60) if n * 10 <= 2 * (10 + k % 20 * 10) <= 3 * n * 10][:3] for n in (1, 5, 13, 27, 38, 60)}
    assert {n: sorted(ids) for n, ids in got.items()} == {n: ids for n, ids in expected.items() if ids}


def test_grouped_payables_are_searched_by_vendor_without_a_shuffle(spark, tmp_path):
    rows = [(f"i{k}", f"v{k % 7}", "EUR" if k % 3 else "USD", k) for k in range(200)] + [("none", None, "EUR", 0)]
    df = spark.createDataFrame(rows, "invoice_id string, vendor string, currency string, n int")
    table = write_grouped_table(df, str(tmp_path / "grouped"), "vendor", "currency")
    first = table.withColumn("rank", F.row_number().over(Window.partitionBy("vendor", "currency").orderBy("n")))
    assert sorted(table.collect(), key=str) == sorted(df.collect(), key=str)
    earliest = {}
    for row in rows:
        earliest.setdefault(row[1:3], row[0])
    assert sorted(r.invoice_id for r in first.where("rank = 1").collect()) == sorted(earliest.values())
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
