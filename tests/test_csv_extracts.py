"""CSV extracts: columns by name, text unchanged, unreadable records set aside."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tresorium.sources.csv_extracts import read_extract, require_files
from tresorium.sources.ledgers import MissingColumnsError

HEADER = "note,recorded_at,actual_payment_date,currency,amount,due_date,issue_date,vendor,invoice_id\n"


def _write(folder, text, name="ap_data.csv"):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_columns_are_found_by_name_and_text_survives(spark, tmp_path):
    # Made-up records with awkward text.
    _write(tmp_path, HEADER + 'x,2024-01-02T03:04:05.000006Z,,eur ,10.50,2024-02-01,2024-01-01," Ünal, ""A""\nB ",AP-1\n'
                              ',2024-01-02T00:00:00Z,2024-03-01,USD,-3,2024-02-01,2024-01-01,"",AP-2\n')
    accepted, rejected = read_extract(spark, str(tmp_path), "payables")
    first, second = accepted.orderBy("invoice_id").collect()
    assert first.vendor == ' Ünal, "A"\nB ' and first.currency == "eur " and first.amount == Decimal("10.50")
    assert first.recorded_at == dt.datetime(2024, 1, 2, 3, 4, 5, 6) and first.actual_payment_date is None
    assert second.vendor == "" and second.actual_payment_date == dt.date(2024, 3, 1)
    assert rejected.count() == 0


def test_unreadable_records_are_set_aside_with_a_reason(spark, tmp_path):
    # Made-up records: a word for an amount, half a cent, an impossible date, a missing field, a good one.
    good = "x,2024-01-02T00:00:00Z,,EUR,{},{},2024-01-01,V,{}\n"
    _write(tmp_path, HEADER + good.format("n/a", "2024-02-01", "AP-1") + good.format("1.005", "2024-02-01", "AP-2")
           + good.format("1", "2024-02-31", "AP-3") + "x,2024-01-02T00:00:00Z\n" + good.format("1", "2024-02-01", "AP-5"))
    accepted, rejected = read_extract(spark, str(tmp_path), "payables")
    assert [r.invoice_id for r in accepted.select("invoice_id").collect()] == ["AP-5"]
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["amount is not a decimal(18,2): 1.005", "amount is not a decimal(18,2): n/a",
                       "due_date is not a date: 2024-02-31", "the values do not match the header"]
    assert {r.file for r in rejected.collect()} == {"ap_data.csv"}


def test_missing_files_and_columns_are_named(spark, tmp_path):
    _write(tmp_path, "invoice_id,vendor\nAP-1,V\n")
    with pytest.raises(FileNotFoundError, match="ar_data.csv, fx_rates.csv"):
        require_files(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="issue_date, due_date, amount, currency, actual_payment_date"):
        read_extract(spark, str(tmp_path), "payables")
