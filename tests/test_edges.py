"""Hand-worked rows for edges: amount bands, changed inputs, an interrupted quote merge."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tresorium.operators.recommend import similar_payments
from tresorium.plans import fx_jobs
from tresorium.sources import upsert

DAY = dt.date(2024, 1, 1)


def _similar(spark, amount, invoices):
    best = spark.createDataFrame([(1, "v", "EUR", Decimal(amount), 0)], "request_id long, vendor string, c string, amount decimal(18,2), delay int")
    ap = spark.createDataFrame([(f"i{n:06d}", "v", "EUR", Decimal(x), DAY + dt.timedelta(days=n), DAY, 0) for n, x in enumerate(invoices)],
                               "invoice_id string, vendor string, currency string, amount decimal(18,2), due_date date, actual_payment_date date, payment_lag_days int")
    return sorted(r.example_invoice_id for r in similar_payments(best, ap).collect())


def test_band_of_similar_amounts_includes_both_edges(spark):
    assert _similar(spark, "1000.26", ["1500.39", "1500.40", "500.13", "500.12"]) == ["i000000", "i000002"]
    assert _similar(spark, "0.00", ["0.00", "0.01"]) == ["i000000"]
    assert _similar(spark, "-5.00", ["-5.00", "5.00"]) == []


def test_earliest_similar_payments_of_a_large_vendor(spark):
    amounts = [f"{100 + n * 7 % 4000}.{n % 100:02d}" for n in range(5000)]
    asked = Decimal("1234.57")
    want = [f"i{n:06d}" for n, x in enumerate(amounts) if asked <= 2 * Decimal(x) <= 3 * asked][:3]
    assert _similar(spark, "1234.57", amounts) == want


def test_jobs_see_changed_input_files(spark, tmp_path):
    quotes = [(DAY + dt.timedelta(days=n), "USD/EUR", 0.9 + n % 7 / 100, "") for n in range(90)]
    schema = "date date, currency_pair string, rate double, timestamp string"
    for rows in (90, 60):
        spark.createDataFrame(quotes[:rows], schema).write.mode("overwrite").parquet(str(tmp_path / "fx_quotes.parquet"))
        assert fx_jobs.fx_daily_calendar(spark, str(tmp_path)).count() == rows


def test_quote_merge_catches_up_after_a_stop_between_its_commits(spark, tmp_path, monkeypatch):
    schema = "date date, currency_pair string, rate double, timestamp string"
    batch = spark.createDataFrame([(DAY + dt.timedelta(days=n), "USD/EUR", 0.9 + n / 100, "") for n in range(10)], schema)
    quotes, rates = str(tmp_path / "quotes"), str(tmp_path / "rates")
    rates_schema = upsert.fx_derived(batch.select("currency_pair", "date", F.col("rate").alias("quoted"))).schema
    commit = upsert.commit_version
    monkeypatch.setattr(upsert, "commit_version", lambda df, root: commit(df, root) if root == quotes else 1 / 0)
    try:
        upsert.merge_quotes(spark, quotes, rates, batch, rates_schema)
    except ZeroDivisionError:
        pass
    monkeypatch.setattr(upsert, "commit_version", commit)
    assert upsert.merge_quotes(spark, quotes, rates, batch, rates_schema).count() == 10
