"""Ledger selections and aggregations over the current payables and receivables.

Totals add amounts of different currencies without conversion, as the
treasury summaries do; :func:`tresorium.operators.fx_series.usd_equivalent`
converts first when a single currency is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tresorium.functions.columns import monday, money_sum, norm_currency
from tresorium.functions.heavy_items import heavy_items
from tresorium.sources.ledgers import PAYABLES, RECEIVABLES, LedgerSpec


def _horizon_end(as_of: dt.date, days_ahead: int) -> F.Column:
    return F.date_add(F.lit(as_of), days_ahead)


def due_by(ledger: DataFrame, spec: LedgerSpec, as_of: dt.date, days_ahead: int = 30,
           currency: str | None = None) -> DataFrame:
    """Invoices whose target date is on or before ``as_of + days_ahead``; no lower bound."""
    out = ledger.filter(F.col(spec.target_date) <= _horizon_end(as_of, days_ahead))
    if currency is not None:
        out = out.filter(F.col("currency") == F.upper(F.trim(F.lit(currency))))
    return out


def upcoming_payments(ap: DataFrame, as_of: dt.date, days_ahead: int = 30, currency: str | None = None) -> DataFrame:
    return due_by(ap, PAYABLES, as_of, days_ahead, currency)


def expected_receipts(ar: DataFrame, as_of: dt.date, days_ahead: int = 30, currency: str | None = None) -> DataFrame:
    return due_by(ar, RECEIVABLES, as_of, days_ahead, currency)


def in_window(ledger: DataFrame, spec: LedgerSpec, start: dt.date, end: dt.date) -> DataFrame:
    """Invoices whose target date lies in the closed range ``[start, end]``."""
    return ledger.filter(F.col(spec.target_date).between(F.lit(start), F.lit(end)))


def payables_in_period(ap: DataFrame, start: dt.date, end: dt.date, invoice: str | None = None) -> DataFrame:
    out = in_window(ap, PAYABLES, start, end)
    if invoice is not None:
        out = out.filter(F.col("invoice_id") == F.lit(invoice))
    return out


def cash_flows(ap: DataFrame, ar: DataFrame, as_of: dt.date, days_ahead: int = 30,
               currency: str | None = None) -> DataFrame:
    """Payables and receivables with contractual dates in ``[as_of, as_of + days_ahead]``.

    One row per invoice: ``flow_type`` is ``outflow`` for payables and
    ``inflow`` for receivables.
    """
    end = as_of + dt.timedelta(days=days_ahead)

    def side(ledger: DataFrame, spec: LedgerSpec, flow: str) -> DataFrame:
        return in_window(ledger, spec, as_of, end).select(
            F.lit(flow).alias("flow_type"),
            "invoice_id",
            F.col(spec.party).alias("counterparty"),
            "amount",
            "currency",
            F.col(spec.target_date).alias("expected_date"),
        )

    flows = side(ap, PAYABLES, "outflow").unionByName(side(ar, RECEIVABLES, "inflow"))
    if currency is not None:
        flows = flows.filter(F.col("currency") == norm_currency(F.lit(currency)))
    return flows


def ledger_summary(ledger: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Per currency plus an overall row (currency NULL): count, amount, mean lag, early and late rates."""
    lag = F.col(spec.lag)
    return (
        ledger.rollup("currency")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            money_sum("amount").alias("total_amount"),
            F.avg(lag).cast("double").alias("mean_lag_days"),
            (F.count_if(spec.early) / F.count(F.lit(1))).alias("early_rate"),
            (F.count_if(spec.late) / F.count(F.lit(1))).alias("late_rate"),
            F.grouping_id().alias("_g"),
        )
        .withColumn("currency", F.when(F.col("_g") == 0, F.col("currency")))
        .drop("_g")
    )


def payables_summary(ap: DataFrame) -> DataFrame:
    return ledger_summary(ap, PAYABLES)


def receivables_summary(ar: DataFrame) -> DataFrame:
    return ledger_summary(ar, RECEIVABLES)


def currency_mix(ap: DataFrame, ar: DataFrame) -> DataFrame:
    """Invoice count per ledger and currency."""
    both = ap.select(F.lit("payables").alias("ledger"), "currency").unionByName(
        ar.select(F.lit("receivables").alias("ledger"), "currency"))
    return both.groupBy("ledger", "currency").agg(F.count(F.lit(1)).alias("invoice_count"))


def party_totals(ap: DataFrame, ar: DataFrame, value=None) -> DataFrame:
    """Summed amount per ledger and counterparty (``value`` defaults to ``amount``)."""
    value = F.col("amount") if value is None else value
    both = ap.select(F.lit("payables").alias("ledger"), F.col("vendor").alias("counterparty"), value.alias("v")) \
        .unionByName(ar.select(F.lit("receivables").alias("ledger"), F.col("customer").alias("counterparty"),
                               value.alias("v")))
    return both.groupBy("ledger", "counterparty").agg(F.sum("v").alias("total_amount"))


def top_counterparties(ap: DataFrame, ar: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest counterparties per ledger by summed amount, ties by name.

    The per-ledger window keeps only ``k`` rows per ledger (Spark plans a
    group limit before the window), after the aggregation has reduced the
    ledger to one row per counterparty.
    """
    totals = party_totals(ap, ar)
    w = Window.partitionBy("ledger").orderBy(F.col("total_amount").desc(), F.col("counterparty").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("ledger", F.col("rank").cast("int"), "counterparty",
                F.col("total_amount").cast("decimal(28,2)").alias("total_amount"))
    )


def top_counterparties_share(ap: DataFrame, ar: DataFrame, share: float = 0.01, slack: float = 0.005) -> DataFrame:
    """Counterparties carrying at least ``share`` of a ledger's absolute amount, and none below ``share - slack``.

    Every task sums up its counterparties in a summary of fixed size, so that a ledger of
    many small ones sends few rows; ``est_total`` may miss up to a quarter of ``slack``.
    """
    def side(ledger: DataFrame, spec: LedgerSpec) -> DataFrame:
        return heavy_items(ledger, spec.party, F.abs("amount"), share, slack).select(
            F.lit(spec.name).alias("ledger"), F.col(spec.party).alias("counterparty"), F.col("weight").alias("est_total"))

    return side(ap, PAYABLES).unionByName(side(ar, RECEIVABLES))


def weekly_cash_timeline(ap: DataFrame, ar: DataFrame, as_of: dt.date, days_ahead: int = 30) -> DataFrame:
    """Scheduled payments and receipts summed by Monday week and type."""
    pay = upcoming_payments(ap, as_of, days_ahead).select(
        monday("due_date").alias("week_start"), F.lit("Payment").alias("type"), "amount")
    rec = expected_receipts(ar, as_of, days_ahead).select(
        monday("expected_payment_date").alias("week_start"), F.lit("Receipt").alias("type"), "amount")
    return pay.unionByName(rec).groupBy("week_start", "type").agg(
        money_sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("invoice_count"))
