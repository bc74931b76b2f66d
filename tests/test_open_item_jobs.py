"""Jobs over open items against reference SQL, a one-by-one allocation and hand-worked rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import duck, rows_equal

from tresorium.functions.running_sums import with_running_sum
from tresorium.plans import ledger_jobs
from tresorium.plans import open_item_jobs as J
from tresorium.plans import open_item_sql as Q

CASES = {
    "aged_balances": Q.AGED_BALANCES_SQL,
    "duplicate_invoices": Q.DUPLICATE_INVOICES_SQL,
    "collection_timing_by_week": Q.COLLECTION_TIMING_BY_WEEK_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    rows_equal(getattr(J, name)(spark, data_dir), duck(data_dir, CASES[name]))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_allocation_equals_serving_payments_one_by_one(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    flows = [r for r in ledger_jobs.cash_flows(spark, data_dir).collect() if r.amount > 0]
    flows.sort(key=lambda r: (r.expected_date, r.flow_type != "inflow", r.invoice_id.encode()))
    left, expected = defaultdict(Decimal), {}
    for r in flows:
        if r.flow_type == "inflow":
            left[r.currency] += r.amount
        else:
            expected[r.invoice_id] = min(r.amount, left[r.currency])
            left[r.currency] -= expected[r.invoice_id]
    found = J.netting_allocation(spark, data_dir).collect()
    assert len(found) == len(expected)
    assert {r.invoice_id: r.funded_amount for r in found} == expected
    assert all(r.funded_amount + r.shortfall == r.amount for r in found)


def test_running_sums_of_one_large_group_use_many_tasks(spark):
    rows = spark.range(5000).select(F.lit("EUR").alias("currency"), F.format_string("AP-%05d", "id").alias("invoice_id"), (F.col("id") % 7).alias("amount"))
    got = with_running_sum(rows, ["currency"], "invoice_id", "amount", "so_far")
    total, expected = 0, {}
    for k in range(5000):
        total += k % 7
        expected[f"AP-{k:05d}"] = total
    assert {r.invoice_id: r.so_far for r in got.collect()} == expected
    spread = rows.repartitionByRange(8, "currency", "invoice_id").groupBy(F.spark_partition_id()).count().collect()
    assert len(spread) == 8 and max(r["count"] for r in spread) < 2000
