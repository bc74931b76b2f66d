"""Packaged jobs over open items: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tresorium.functions.columns import monday, money_sum
from tresorium.operators import open_items as O
from tresorium.operators.ledger_history import utc_day
from tresorium.plans.behavior_jobs import collection_forecast_rows
from tresorium.plans.inputs import REPORT_DATE, current_ap, current_ar, raw
from tresorium.sources.ledgers import PAYABLES, RECEIVABLES


def aged_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open balances of all vendors and customers at every month end, by how long they are overdue."""

    def side(ledger: DataFrame, spec) -> DataFrame:
        last_day = raw(spark, data_dir, spec.name).agg(F.max(utc_day(F.col("recorded_at")))).scalar()
        return O.aged_balances(ledger, spec, last_day)

    return side(current_ap(spark, data_dir), PAYABLES).unionByName(side(current_ar(spark, data_dir), RECEIVABLES))


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier invoices that seem to bill the same thing twice within a week."""
    return O.duplicate_invoices(current_ap(spark, data_dir))


def netting_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payments of the next 30 days receipts of the same currency can fund, and what is missing."""
    return O.allocate_receipts(current_ap(spark, data_dir), current_ar(spark, data_dir), REPORT_DATE)


def collection_timing_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open receivables summed by the Monday week of their forecast collection; null weeks have no forecast."""
    return collection_forecast_rows(spark, data_dir).groupBy(monday("expected_collection_at").alias("week_start"), "currency").agg(
        F.count(F.lit(1)).alias("receipts"), money_sum("amount").alias("total_amount"))
