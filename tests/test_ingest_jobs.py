"""Merges and streaming ingestion: reference SQL, batch independence, restart and late quotes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from support import duck, rows_equal

from tresorium.plans import ingest_jobs as J
from tresorium.plans import ingest_sql as Q
from tresorium.sources import upsert
from tresorium.sources.ledgers import PAYABLES, clean_fx
from tresorium.sources.upsert import merge_ledger, read_latest

CASES = {
    "payables_upsert": Q.PAYABLES_UPSERT_SQL,
    "receivables_upsert": Q.RECEIVABLES_UPSERT_SQL,
    "payables_stream_ingest": Q.PAYABLES_STREAM_INGEST_SQL,
    "receivables_stream_ingest": Q.RECEIVABLES_STREAM_INGEST_SQL,
    "fx_quotes_stream_ingest": Q.FX_QUOTES_STREAM_INGEST_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    rows_equal(getattr(J, name)(spark, data_dir), duck(data_dir, CASES[name]))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_in_any_order_and_reruns_converge(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/payables.parquet")
    parts = [raw.filter(F.abs(F.hash("invoice_id", "recorded_at")) % 3 == k) for k in range(3)]
    whole = merge_ledger(spark, tempfile.mkdtemp(prefix="upsert-"), raw, PAYABLES)
    root = tempfile.mkdtemp(prefix="upsert-")
    for k in (2, 0, 2, 1, 0):
        got = merge_ledger(spark, root, parts[k], PAYABLES)
    assert _rows(got) == _rows(whole)


def _files(root):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, files in os.walk(os.path.join(root, "rows")) for f in files if f.endswith(".parquet")}


def test_small_batches_rewrite_only_their_buckets(spark, sf001):
    """One invoice gets a newer version; only the bucket that holds it is written again."""
    raw = spark.read.parquet(f"{sf001}/payables.parquet")
    root = tempfile.mkdtemp(prefix="upsert-")
    table = merge_ledger(spark, root, raw, PAYABLES)
    before, places = _files(root), set(table.inputFiles())
    one = table.orderBy("invoice_id").limit(1).withColumn("recorded_at", F.expr("recorded_at + interval 1 day")).withColumn("vendor", F.lit("renamed"))
    after = merge_ledger(spark, root, one, PAYABLES)
    files = _files(root)
    assert {f: files[f] for f in before} == before and len(files) == len(before) + 1
    assert len(set(after.inputFiles()) - places) == 1 and len(places - set(after.inputFiles())) == 1
    assert after.where("vendor = 'renamed'").count() == 1 and after.count() == table.count()
    merge_ledger(spark, root, one, PAYABLES)
    merge_ledger(spark, root, raw, PAYABLES)
    assert _files(root) == files


def test_a_merge_that_stops_before_its_commit_changes_nothing(spark, sf001, monkeypatch):
    raw = spark.read.parquet(f"{sf001}/payables.parquet")
    root = tempfile.mkdtemp(prefix="upsert-")
    half = merge_ledger(spark, root, raw.where("hash(invoice_id) % 2 = 0"), PAYABLES, buckets=3)
    expected = _rows(half)
    monkeypatch.setattr(upsert, "commit_version", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        merge_ledger(spark, root, raw, PAYABLES)
    assert _rows(upsert.read_ledger(spark, root, half.schema)) == expected
    monkeypatch.undo()
    assert _rows(merge_ledger(spark, root, raw, PAYABLES)) == _rows(merge_ledger(spark, tempfile.mkdtemp(prefix="upsert-"), raw, PAYABLES))


def test_older_version_never_replaces_newer(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/payables.parquet")
    root = tempfile.mkdtemp(prefix="upsert-")
    merge_ledger(spark, root, raw, PAYABLES)
    older = raw.withColumn("recorded_at", F.col("recorded_at") - F.expr("INTERVAL 1 DAY")) \
        .withColumn("vendor", F.lit("changed"))
    after = merge_ledger(spark, root, older, PAYABLES)
    assert after.filter(F.col("vendor") == "changed").count() == 0


def test_stream_resumes_after_stop_without_loss(spark, sf001):
    from tresorium.streaming.ingest import ingest_payables
    raw = spark.read.parquet(f"{sf001}/payables.parquet")
    src = tempfile.mkdtemp(prefix="extracts-")
    base = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    # Late rows: the newest versions arrive in the first files, older ones later.
    order = F.abs(F.hash("invoice_id", "recorded_at")) % 4
    for k in range(4):
        raw.filter(order == k).coalesce(1).write.parquet(os.path.join(src, f"payables-{k}.parquet.d"))
    first = os.path.join(src, "payables-[01].parquet.d")
    ingest_payables(spark, first, table, ckpt)
    got = ingest_payables(spark, os.path.join(src, "payables-*.parquet.d"), table, ckpt)
    expected = merge_ledger(spark, tempfile.mkdtemp(prefix="upsert-"), raw, PAYABLES)
    assert _rows(got) == _rows(expected)
    again = ingest_payables(spark, os.path.join(src, "payables-*.parquet.d"), table, ckpt)
    assert _rows(again) == _rows(expected)


def test_late_quotes_correct_returns_and_volatility(spark, sf001):
    from tresorium.streaming.ingest import RATES_SCHEMA, ingest_fx_quotes
    raw = spark.read.parquet(f"{sf001}/fx_quotes.parquet")
    src = tempfile.mkdtemp(prefix="quotes-")
    base = tempfile.mkdtemp(prefix="fxstream-")
    late = F.dayofmonth("date") % 5 == 0
    raw.filter(~late).coalesce(1).write.parquet(os.path.join(src, "a"))
    raw.filter(late).coalesce(1).write.parquet(os.path.join(src, "b"))
    args = (os.path.join(base, "q"), os.path.join(base, "r"), os.path.join(base, "c"))
    ingest_fx_quotes(spark, os.path.join(src, "[a]"), *args)
    got = ingest_fx_quotes(spark, os.path.join(src, "[ab]"), *args)
    expected = clean_fx(raw).select(*RATES_SCHEMA.fieldNames())
    assert _rows(got) == _rows(expected)
    assert read_latest(spark, args[1], RATES_SCHEMA).count() == expected.count()
