"""Same-currency netting of expected receipts against payments.

All netting works on the cash flows of a horizon (see
:func:`tresorium.operators.ledger.cash_flows`), reduced first to one row per
(bucket or day, currency).  Those reduced tables are tiny compared with the
ledgers, so everything after the first aggregation is cheap; the weekly bucket
spine has ``days_ahead // 7 + 1`` rows and is broadcast by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tresorium.functions.columns import money_sum

OUT = "outflow"
IN = "inflow"


def _bucket_bounds(as_of: dt.date, days_ahead: int) -> tuple[F.Column, F.Column]:
    start = F.date_add(F.lit(as_of), (F.col("bucket") * 7).cast("int"))
    end = F.least(F.date_add(start, 6), F.lit(as_of + dt.timedelta(days=days_ahead)))
    return start, end


def _side_sums(group_cols: list) -> list[F.Column]:
    return [
        money_sum(F.when(F.col("flow_type") == OUT, F.col("amount"))).alias("outflow"),
        money_sum(F.when(F.col("flow_type") == IN, F.col("amount"))).alias("inflow"),
    ]


def netting_by_currency(flows: DataFrame, as_of: dt.date, days_ahead: int) -> DataFrame:
    """Per weekly bucket and currency: outflow, inflow, net, offset and residual."""
    bucket = F.floor(F.datediff("expected_date", F.lit(as_of)) / 7).cast("int")
    agg = flows.groupBy(bucket.alias("bucket"), "currency").agg(*_side_sums([]))
    start, end = _bucket_bounds(as_of, days_ahead)
    net = (F.col("inflow") - F.col("outflow"))
    return agg.select(
        "bucket",
        start.alias("bucket_start"),
        end.alias("bucket_end"),
        "currency",
        "outflow",
        "inflow",
        net.cast("decimal(29,2)").alias("net"),
        F.least("inflow", "outflow").cast("decimal(28,2)").alias("offset"),
        F.abs(net).cast("decimal(29,2)").alias("residual"),
    )


def bucket_spine(spark: SparkSession, as_of: dt.date, days_ahead: int) -> DataFrame:
    start, end = _bucket_bounds(as_of, days_ahead)
    return spark.range(0, days_ahead // 7 + 1).select(F.col("id").cast("int").alias("bucket")) \
        .select("bucket", start.alias("bucket_start"), end.alias("bucket_end"))


def netting_by_bucket(by_currency: DataFrame, as_of: dt.date, days_ahead: int) -> DataFrame:
    """Per bucket, empty ones included: gross, offset, residual, efficiency and label."""
    spark = by_currency.sparkSession
    per_bucket = by_currency.groupBy("bucket").agg(
        F.sum(F.col("inflow") + F.col("outflow")).alias("gross"),
        F.sum("offset").alias("offset"),
        F.sum("residual").alias("residual"),
    )
    spine = bucket_spine(spark, as_of, days_ahead)
    joined = spine.join(per_bucket, "bucket", "left")
    gross = F.coalesce(F.col("gross"), F.lit(0)).cast("decimal(28,2)")
    return joined.select(
        "bucket",
        F.concat_ws(" to ", F.date_format("bucket_start", "yyyy-MM-dd"), F.date_format("bucket_end", "yyyy-MM-dd"))
        .alias("label"),
        gross.alias("gross"),
        F.coalesce(F.col("offset"), F.lit(0)).cast("decimal(28,2)").alias("offset"),
        F.coalesce(F.col("residual"), F.lit(0)).cast("decimal(29,2)").alias("residual"),
        F.when(gross == 0, F.lit(0.0)).otherwise(F.col("offset").cast("double") / gross.cast("double"))
        .alias("efficiency"),
    )


def netting_summary(by_bucket: DataFrame, best_threshold: float = 0.6, best_count: int = 3) -> DataFrame:
    """One row: totals, efficiency, coverage, rating and the first buckets above the threshold."""
    agg = by_bucket.agg(
        money_sum("offset").alias("total_offset"),
        money_sum("residual", 29).alias("total_residual"),
        money_sum("gross").alias("total_gross"),
        F.collect_list(F.when(F.col("efficiency") > best_threshold, F.struct("bucket", "label"))).alias("_best"),
        F.count(F.lit(1)).cast("int").alias("bucket_count"),
    )
    eff = F.when(F.col("total_gross") == 0, F.lit(0.0)).otherwise(
        F.col("total_offset").cast("double") / F.col("total_gross").cast("double"))
    return agg.withColumn("efficiency", eff).select(
        "total_offset",
        "total_residual",
        "total_gross",
        "efficiency",
        (F.col("efficiency") * 2).alias("coverage"),
        F.when(F.col("efficiency") > 0.7, "excellent").when(F.col("efficiency") > 0.4, "moderate")
        .otherwise("limited").alias("rating"),
        F.slice(F.transform(F.array_sort("_best"), lambda s: s["label"]), 1, best_count).alias("best_buckets"),
        "bucket_count",
    )


def netting_latest_bucket(by_currency: DataFrame, days_ahead: int) -> DataFrame:
    """Currency rows of the last bucket of the horizon with the netted percentage."""
    gross = F.col("inflow") + F.col("outflow")
    return by_currency.filter(F.col("bucket") == days_ahead // 7).select(
        "currency", "outflow", "inflow", "offset",
        F.when(gross == 0, None).otherwise(F.lit(100.0) * F.col("offset").cast("double") / gross.cast("double"))
        .alias("netted_pct"),
    )


def daily_sides(flows: DataFrame) -> DataFrame:
    """Inflow and outflow per day and currency."""
    return flows.groupBy(F.col("expected_date").alias("date"), "currency").agg(*_side_sums([]))


def same_day_groups(flows: DataFrame) -> DataFrame:
    """Days and currencies that have both receipts and payments, with their offset."""
    return daily_sides(flows).filter((F.col("inflow") > 0) & (F.col("outflow") > 0)) \
        .withColumn("offset", F.least("inflow", "outflow").cast("decimal(28,2)"))


def same_day_offsets(flows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest same-day offsets, ties by date then currency."""
    groups = same_day_groups(flows)
    w = Window.orderBy(F.col("offset").desc(), F.col("date").asc(), F.col("currency").asc())
    # The groups are one row per (day, currency) of the horizon, so a global
    # top-k (planned as TakeOrderedAndProject) is bounded by the horizon length.
    top = groups.orderBy(F.col("offset").desc(), F.col("date").asc(), F.col("currency").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "date", "currency", "inflow", "outflow", "offset")


def same_day_offset_summary(flows: DataFrame, large: float = 10_000.0, top: int = 3) -> DataFrame:
    """Over all same-day groups: count, total offset, large groups and busiest currencies."""
    groups = same_day_groups(flows)
    per_ccy = groups.groupBy("currency").agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.col("n").desc(), F.col("currency").asc()).limit(top)
    ranked = per_ccy.agg(
        F.slice(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "currency"))),
                            lambda s: s["currency"]), 1, top).alias("top_currencies"))
    totals = groups.agg(
        F.count(F.lit(1)).alias("group_count"),
        money_sum("offset").alias("total_offset"),
        F.count_if(F.col("offset") > large).alias("large_count"),
    )
    return totals.crossJoin(ranked).select(
        "group_count", "total_offset", "large_count",
        F.coalesce("top_currencies", F.array().cast("array<string>")).alias("top_currencies"))


def delay_netting_effect(flows_wide: DataFrame, flows: DataFrame, delays=(3, 7, 14),
                         rate: float = 0.005) -> DataFrame:
    """Effect on same-day netting of delaying each payment alone by each of ``delays`` days.

    ``flows_wide`` supplies the daily totals and must reach ``max(delays)`` days
    past the horizon of ``flows``.  ``improvement`` re-measures only the
    original day; ``net_improvement`` also counts the day the payment moves to.
    Each day and currency first gets the totals of the days it could move to, so
    a payment meets one small table, once.
    """
    daily = daily_sides(flows_wide).select("date", "currency", "outflow", "inflow")
    k = F.col("k")
    later = daily.withColumn("k", F.explode(F.array(*[F.lit(d) for d in delays]))).groupBy(
        F.date_sub("date", k).alias("date"), "currency").agg(
        *[F.max(F.when(k == d, F.col(side))).alias(f"{side}_{d}") for d in delays for side in ("outflow", "inflow")])
    pay = flows.filter(F.col("flow_type") == OUT).select(
        "invoice_id", "currency", F.col("expected_date").alias("date"), "amount")
    j = pay.join(daily.join(later, ["date", "currency"], "left"), ["date", "currency"], "left")
    a = F.col("amount")

    def total(column: str) -> F.Column:
        return F.coalesce(column, F.lit(0).cast("decimal(28,2)"))

    def gain(day: str, moved: F.Column) -> F.Column:
        out, into = total(f"outflow{day}"), total(f"inflow{day}")
        return F.least(out + moved, into) - F.least(out, into)

    here = gain("", -a)
    net = [F.struct((here + gain(f"_{d}", a)).cast("decimal(28,2)").alias("full"), F.lit(-d).alias("nk")) for d in delays]
    best = j.select(
        "invoice_id", "currency", "date", "amount",
        F.struct(here.cast("decimal(28,2)").alias("imp"), F.lit(-min(delays)).alias("nk")).alias("b"),
        (F.greatest(*net) if len(net) > 1 else net[0]).alias("n"))
    return best.select(
        "invoice_id", "currency", "date", "amount",
        F.when(F.col("b.imp") > 0, -F.col("b.nk")).otherwise(0).cast("int").alias("best_delay"),
        F.col("b.imp").alias("improvement"),
        (F.lit(rate) * F.col("b.imp").cast("double")).alias("benefit"),
        F.when(F.col("n.full") > 0, -F.col("n.nk")).otherwise(0).cast("int").alias("net_best_delay"),
        F.col("n.full").alias("net_improvement"),
    )


def delay_netting_summary(effect: DataFrame) -> DataFrame:
    """Per currency: payments analysed, benefit, and those worth delaying."""
    return effect.groupBy("currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("benefit").alias("total_benefit"),
        F.count_if(F.col("best_delay") > 0).alias("worth_delaying"),
        F.coalesce(F.sum(F.when(F.col("best_delay") > 0, F.col("benefit"))), F.lit(0.0)).alias("worth_delaying_benefit"),
        F.count_if(F.col("net_best_delay") > 0).alias("net_worth_delaying"),
        money_sum(F.when(F.col("net_best_delay") > 0, F.col("net_improvement"))).alias("net_total_improvement"),
    )
