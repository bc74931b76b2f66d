"""Payment-date recommendations.

Each payment request expands into candidate dates (options).  Every option is
scored on four legs, all computed as joins against small precomputed tables:

* FX: the expected move of the invoice currency against the US dollar, read
  from a *forecast curve* ``(currency_pair, step, current_rate,
  predicted_rate, mean_error, volatility)`` for the as-of date;
* netting: same-currency receipts expected within three days of the option
  date, from daily receivable totals widened to a 7-day sum per day;
* behaviour: how well the option's delay matches the vendor's usual lag;
* capital: the working capital tied up by paying late.

The weighted composite picks the best option per request; the runner-up
options, explanations, similar past payments and a rail label derive from the
same scored table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tresorium.functions.columns import clamp, codes
from tresorium.operators.fx_series import adjusted_volatility, forecast_confidence
from tresorium.session import checkpointed

DEFAULT_OFFSETS = (0, 3, 7, 14)


@dataclass(frozen=True)
class Weights:
    """Weights of the composite score and the daily capital rate."""

    fx: float = 0.4
    netting: float = 0.3
    behavior: float = 0.2
    capital: float = 0.1
    daily_capital_rate: float = 0.0003
    netting_window_days: int = 3


def options(requests: DataFrame) -> DataFrame:
    """One row per request and candidate date, in list order.

    The caller's ``payment_options`` are used as given (repeats and dates
    before the due date kept); a NULL or empty list means the default dates
    ``due + 0, 3, 7, 14``.
    """
    given = F.col("payment_options")
    is_default = given.isNull() | (F.size(given) == 0)
    defaults = F.array(*[F.date_add("due_date", k) for k in DEFAULT_OFFSETS])
    chosen = F.when(is_default, defaults).otherwise(given)
    base = [c for c in requests.columns if c != "payment_options"]
    return requests.select(*base, is_default.alias("is_default"), F.posexplode(chosen).alias("position", "option_date")) \
        .withColumn("delay", F.datediff("option_date", "due_date")) \
        .withColumn("position", F.col("position").cast("int"))


def fx_leg(opts: DataFrame, pair_map: DataFrame, curve: DataFrame, as_of: dt.date | str) -> DataFrame:
    """FX score per option from the forecast curve.

    ``pair_map`` is ``(currency, fx_pair)``; options join it on the
    normalised currency ``c``.  ``curve`` rows are per pair and step.
    ``as_of`` is one date for all, or the name of a column that gives the
    date of each option and of each curve.
    """
    dated = [as_of] if isinstance(as_of, str) else []
    d = F.datediff("option_date", F.col(as_of) if dated else F.lit(as_of))
    h = F.least(F.when(d < 0, F.lit(1)).otherwise(d), F.lit(30))
    pm = pair_map.select(F.col("currency").alias("_pc"), "fx_pair")
    cv = curve.select(F.col("currency_pair").alias("fx_pair"), F.col("step").alias("horizon"), *dated,
                      "current_rate", "predicted_rate", "mean_error", "volatility")
    # A few pairs and 30 steps for each date; the options, several for each invoice, stay where they are.
    j = (opts.join(F.broadcast(pm), F.col("c") == F.col("_pc"), "left").drop("_pc")
         .withColumn("horizon", h.cast("int"))
         .join(F.broadcast(cv), ["fx_pair", "horizon", *dated], "left"))
    no_pair = F.col("fx_pair").isNull()
    failed = (F.col("horizon") == 0) | F.col("predicted_rate").isNull() | F.col("current_rate").isNull()
    change = F.lit(100.0) * (F.col("predicted_rate") - F.col("current_rate")) / F.col("current_rate")
    conf = forecast_confidence(F.col("mean_error"), adjusted_volatility(F.col("volatility"), F.col("horizon")))
    return j.select(
        *opts.columns, "fx_pair", "horizon",
        F.when(no_pair | failed, F.lit(0.0)).otherwise(change).alias("change_pct"),
        F.when(no_pair | failed, F.lit(0.5)).otherwise(clamp(F.lit(0.5) - 10 * change, 0.0, 1.0)).alias("fx_score"),
        F.when(no_pair, F.lit(0.5)).when(failed, F.lit(0.3)).otherwise(conf).alias("fx_confidence"),
        F.when(no_pair | failed, F.lit(True)).otherwise(change < 0).alias("favourable"),
        F.when(no_pair, "no_pair").when(failed, "failed").otherwise("ok").alias("fx_status"),
    )


def receipts_window(ar: DataFrame, days: int = 3) -> DataFrame:
    """Per currency and day, summed receivable amounts expected within ``days`` of it.

    Receivables are reduced to daily totals first; each daily total is then
    spread to the ``2 * days + 1`` days it covers and re-summed, which turns
    the range condition into an equi-join key.
    """
    daily = ar.groupBy("currency", F.col("expected_payment_date").alias("d")).agg(F.sum("amount").alias("a"))
    spread = daily.select("currency", "a", "d", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("k"))
    return spread.groupBy("currency", F.date_add("d", F.col("k")).alias("day")).agg(
        F.sum("a").cast("decimal(28,2)").alias("receipts"))


def netting_leg(opts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Offset ratio and netting score per option from the receipts window table."""
    r = receipts.select(F.col("currency").alias("_rc"), F.col("day").alias("_rd"), "receipts")
    # One row for each currency and day.
    j = opts.join(F.broadcast(r), (F.col("c") == F.col("_rc")) & (F.col("option_date") == F.col("_rd")), "left").drop("_rc", "_rd")
    rec = F.coalesce(F.col("receipts"), F.lit(0).cast("decimal(28,2)"))
    a = F.col("amount")
    ratio = F.least(a, rec).cast("double") / a.cast("double")
    return j.withColumn("receipts", rec).withColumn(
        "offset_ratio", F.when(a == 0, F.lit(0.0)).otherwise(ratio)).withColumn(
        "netting_score", F.when(a == 0, F.lit(0.5)).otherwise(F.lit(0.2) + F.lit(0.8) * F.col("offset_ratio")))


def with_profiles(rows: DataFrame, vendor_profiles: DataFrame) -> DataFrame:
    """Adds the vendor's ``m``, ``s`` and ``q``; cheapest for requests that are not yet expanded into options."""
    vp = vendor_profiles.select(F.col("vendor").alias("_v"), "m", "s", "q")
    return rows.join(vp, F.col("vendor") == F.col("_v"), "left").drop("_v")


def behavior_leg(opts: DataFrame, vendor_profiles: DataFrame | None = None) -> DataFrame:
    """Closeness of each option's delay to the vendor's usual lag, across all currencies.

    ``vendor_profiles`` is ``(vendor, m, s, q)`` of usable all-currency profiles, or None if
    :func:`with_profiles` has added them.
    """
    j = opts if vendor_profiles is None else with_profiles(opts, vendor_profiles)
    known = F.col("m").isNotNull() & F.col("s").isNotNull()
    close = F.greatest(F.lit(0.0), 1 - F.abs(F.col("delay") - F.col("m")) / (F.col("s") + 1))
    return j.withColumn("closeness", F.when(known, close)).withColumn(
        "behavior_score",
        F.when(known, F.col("closeness") * F.col("q") + 0.5 * (1 - F.col("q"))).otherwise(F.lit(0.5))
    ).drop("m", "s", "q")


def capital_leg(opts: DataFrame, w: Weights = Weights()) -> DataFrame:
    late = F.col("delay") > 0
    return opts.withColumn(
        "capital_cost", F.when(late, F.col("amount").cast("double") * w.daily_capital_rate * F.col("delay"))
        .otherwise(F.lit(0.0))).withColumn(
        "relative_cost", F.when(late, F.least(F.col("delay") / F.lit(30.0), F.lit(1.0))).otherwise(F.lit(0.0)))


def score_options(opts: DataFrame, pair_map: DataFrame, curve: DataFrame, receipts: DataFrame,
                  vendor_profiles: DataFrame | None, as_of: dt.date | str, w: Weights = Weights()) -> DataFrame:
    """All four legs, the composite and the rank of every option within its request."""
    s = capital_leg(behavior_leg(netting_leg(fx_leg(opts, pair_map, curve, as_of), receipts), vendor_profiles), w)
    comp = (w.fx * F.col("fx_score") + w.netting * F.col("netting_score") + w.behavior * F.col("behavior_score")
            + w.capital * (1 - F.col("relative_cost")))
    s = s.withColumn("composite", comp)
    order = Window.partitionBy("request_id").orderBy(F.round("composite", 9).desc(), F.col("position").asc())
    return s.withColumn("rank", F.row_number().over(order).cast("int"))


def best_options(scored: DataFrame, as_of: dt.date) -> DataFrame:
    stamp = as_of.strftime("%Y%m%d") + "000000"
    return scored.filter(F.col("rank") == 1).select(
        "*",
        F.concat(F.lit("REC-"), F.col("invoice_id"), F.lit(f"-{stamp}")).alias("recommendation_id"),
        F.col("option_date").alias("payment_date"),
        F.col("composite").alias("confidence_score"),
        F.col("change_pct").alias("expected_fx_change_pct"),
        F.lit(True).alias("override_allowed"),
    )


def option_action(delay: F.Column) -> F.Column:
    return F.when(delay == 0, "on_time").when(delay > 0, "delay").otherwise("early")


def tradeoffs() -> F.Column:
    arr = codes(
        F.when(F.col("relative_cost") > 0.7, "high_capital_cost"),
        F.when(F.col("fx_score") < 0.4, "unfavourable_fx"),
        F.when(F.col("netting_score") < 0.4, "weak_netting"),
    )
    return F.when(F.size(arr) == 0, F.array(F.lit("balanced"))).otherwise(arr)


def alternatives(scored: DataFrame, max_rank: int = 4) -> DataFrame:
    return scored.filter(F.col("rank").between(2, max_rank)).select(
        "request_id", "rank", F.col("option_date").alias("payment_date"),
        option_action(F.col("delay")).alias("action"), F.col("composite").alias("score"),
        tradeoffs().alias("tradeoffs"))


def explanations(scored: DataFrame) -> DataFrame:
    """Codes explaining the chosen option, with its margin over the best different date."""
    # Both windows use the partitioning by request that the ranking has already made.
    request = Window.partitionBy("request_id")
    best_date = F.max(F.when(F.col("rank") == 1, F.col("option_date"))).over(request)
    runner_up = F.max(F.when(F.col("option_date") != F.col("_best_date"), F.col("composite"))).over(request)
    j = (scored.withColumn("_best_date", best_date).withColumn("_runner", runner_up)
         .filter(F.col("rank") == 1))
    d, comp = F.col("delay"), F.col("composite")
    margin = comp - F.col("_runner")
    return j.select(
        "request_id",
        F.when(d == 0, "pay_on_due").when(d > 0, "delay").otherwise("pay_early").alias("action"),
        F.abs(d).cast("int").alias("action_days"),
        codes(F.when(F.col("favourable"), "fx_benefit"), F.when(F.col("offset_ratio") > 0.5, "strong_netting"))
        .alias("benefits"),
        F.when(comp > 0.7, "high").when(comp > 0.4, "medium").otherwise("low").alias("confidence_level"),
        F.when(F.col("fx_confidence") > 0.6, "fx_confident").otherwise("fx_limited").alias("fx_note"),
        F.when(F.col("capital_cost") > 0, "capital_cost").otherwise("no_capital_cost").alias("capital_note"),
        margin.alias("margin"),
        F.when(margin > 0.1, "strong").when(margin > 0.05, "moderate").alias("preference"),
    )


def rails(best: DataFrame) -> DataFrame:
    d = F.col("delay")
    return best.select(
        "request_id",
        F.when(d >= 1, "stablecoin").otherwise("bank_wire").alias("preferred_rail"),
        F.when(d > 7, "bank_wire").alias("fallback_rail"),
        F.when(d > 7, d).cast("int").alias("fallback_wait_days"),
    )


#: Amounts in cents fall into nested ranges of 1, 16, 256, ... cents.
RANGE_BASE = 16
RANGE_LEVELS = 15


def _range_size(level: str) -> Column:
    return F.expr(f"cast(power({RANGE_BASE}, {level}) as bigint)")


def _band_ranges(req: DataFrame) -> DataFrame:
    """One row for each of the largest whole ranges that make up a request's band of amounts.

    The band of amount ``A`` holds all ``x`` with ``A <= 2 x <= 3 A``, compared in whole
    cents.  A level keeps the ranges that no whole range of the next level covers,
    which leaves less than two times sixteen at each end.
    """
    a = F.col("A") * 100
    low, stop = F.expr("(_a + 1) div 2"), F.expr("3 * _a div 2 + 1")
    banded = (req.withColumn("_a", a.cast("bigint")).filter("_a >= 0").withColumns({"_low": low, "_stop": stop})
              .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(RANGE_LEVELS - 1)))).withColumn("_size", _range_size("_level"))
              .withColumns({"_f": F.expr("(_low + _size - 1) div _size"), "_t": F.expr("_stop div _size"),
                            "_uf": F.expr(f"(_low + {RANGE_BASE} * _size - 1) div ({RANGE_BASE} * _size) * {RANGE_BASE}"),
                            "_ut": F.expr(f"_stop div ({RANGE_BASE} * _size) * {RANGE_BASE}")}).filter("_f < _t"))
    none = "cast(array() as array<bigint>)"
    ranges = F.expr(f"""case when _uf >= _ut then sequence(_f, _t - 1)
        else concat(if(_f < _uf, sequence(_f, _uf - 1), {none}), if(_ut < _t, sequence(_ut, _t - 1), {none})) end""")
    return banded.withColumn("_range", F.explode(ranges)).select(*req.columns, "_level", "_range")


#: Earliest invoices of a vendor and currency that are looked through before its ranges of amounts are.
FIRST_INVOICES = 1000


def _earliest_by_range(req: DataFrame, cand: DataFrame, k: int) -> DataFrame:
    """The ``k`` earliest invoices of every amount range that a request's band is made up of.

    A group-limited rank keeps them, so no task gathers a large vendor's invoices.
    """
    cents = (F.col("x") * 100).cast("bigint")
    # A range inside the band of A is no larger than A + 1 cents, and A is at most twice the invoice.
    levels = F.filter(F.sequence(F.lit(0), F.lit(RANGE_LEVELS - 1)),
                      lambda j: F.pow(F.lit(float(RANGE_BASE)), j) <= 2 * F.col("_x") + 1)
    placed = (cand.withColumn("_x", cents).filter("_x >= 0").withColumn("_l", F.explode(levels))
              .withColumn("_s", _range_size("_l"))
              .withColumn("_r", F.expr("_x div _s")).drop("_x", "_s"))
    earliest = Window.partitionBy("_v", "_c", "_l", "_r").orderBy("due_date", "invoice_id")
    heads = placed.withColumn("_rn", F.row_number().over(earliest)).filter(F.col("_rn") <= k)
    return _band_ranges(req).join(heads, (F.col("vendor") == F.col("_v")) & (F.col("c") == F.col("_c"))
                                  & (F.col("_level") == F.col("_l")) & (F.col("_range") == F.col("_r")))


def similar_payments(best: DataFrame, ap: DataFrame, k: int = 3, min_similarity: float = 0.3) -> DataFrame:
    """Up to ``k`` earliest-due past payables of the same vendor and currency within 0.5x-1.5x the amount.

    Most requests find them among the first invoices of their vendor and currency.  Where
    these are not all and hold fewer than ``k``, the earliest invoices of every nested amount
    range are searched: a request's band is made up of whole ranges, so the ``k`` earliest of
    its ranges' rows are the ``k`` earliest of the band.  Of these, the ones with a similarity
    above ``min_similarity`` are returned.
    """
    req = best.select("request_id", "vendor", "c", F.col("amount").alias("A"), F.col("delay").alias("D"))
    cand = ap.select(F.col("vendor").alias("_v"), F.col("currency").alias("_c"), "invoice_id", "due_date",
                     F.col("amount").alias("x"), "actual_payment_date", F.col("payment_lag_days").alias("lag"))
    found = ["request_id", "vendor", "c", "A", "D", "invoice_id", "due_date", "x", "actual_payment_date", "lag"]
    order = Window.partitionBy("request_id").orderBy("due_date", "invoice_id")

    def first(rows, extra=()):
        return rows.select(*found, *extra).withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k)

    seen = Window.partitionBy("_v", "_c").orderBy("due_date", "invoice_id")
    early = cand.withColumn("_n", F.row_number().over(seen)).filter(F.col("_n") <= FIRST_INVOICES + 1)
    # The invoice after the first ones always matches: if it is among the k earliest, the search has to go on.
    near = checkpointed(first(req.join(early, (F.col("vendor") == F.col("_v")) & (F.col("c") == F.col("_c")) & (
        (F.col("_n") > FIRST_INVOICES) | ((F.col("A") <= 2 * F.col("x")) & (2 * F.col("x") <= 3 * F.col("A"))))), ["_n"]))
    rest = near.filter(F.col("_n") > FIRST_INVOICES).select("request_id", "vendor", "c", "A", "D")
    # At most one row for every FIRST_INVOICES invoices.
    large = rest.select(F.col("vendor").alias("_v"), F.col("c").alias("_c")).distinct()
    far = first(_earliest_by_range(rest, cand.join(F.broadcast(large), ["_v", "_c"], "left_semi"), k))
    top = near.join(rest.select("request_id"), "request_id", "left_anti").drop("_n").unionByName(far)
    gap = F.abs(F.col("lag") - F.col("D"))
    sim = F.greatest(F.lit(0.0), 1 - gap / F.lit(30.0))
    return top.filter(F.col("lag").isNotNull()).withColumn("similarity", sim).filter(
        F.col("similarity") > min_similarity).select(
        "request_id", F.col("invoice_id").alias("example_invoice_id"), "actual_payment_date",
        F.col("x").alias("amount"), "similarity",
        F.when(gap <= 3, "similar").when(F.col("lag") < F.col("D"), "paid_earlier").otherwise("paid_later")
        .alias("outcome"))
