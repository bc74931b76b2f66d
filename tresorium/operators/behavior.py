"""Payment and collection behaviour: profiles, monthly patterns, trends, insights and timing forecasts.

A profile summarises the lag between the target date (due or expected) and
the actual payment for four groupings at once: (party, currency), party over
all currencies, currency over all parties, and everything.  The four
groupings are produced by one expansion of each invoice into four keys (the
same plan ``cube`` builds), followed by a single partially-combined
aggregation, so a party holding a large share of the ledger only adds rows to
map-side partial sums, never to one task's input.

Everything here works on sums of lags that can be added up in any order
(:func:`lag_sums`).  Jobs that need several of these results write the sums per
party, currency and payment day once (:func:`payment_days`) and read the ledger no more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tresorium.functions.columns import add_fractional_days, codes, days_between_floor, monday, money_sum
from tresorium.session import checkpointed
from tresorium.sources.ledgers import LedgerSpec

ALL_CURRENCIES = "all_currencies"
MIN_ROWS = 10
KEY = ["g", "party", "currency"]


GROUPINGS = (0, 1, 2, 3)


def expand_groups(sums: DataFrame, spec: LedgerSpec, extra: list[str], groupings: tuple[int, ...] = GROUPINGS) -> DataFrame:
    """Each row once per profile grouping, keyed ``(g, party, currency)``.

    ``g`` is 0 for (party, currency), 1 for the party over all currencies, 2
    for the currency over all parties and 3 for all invoices.
    """
    p, c = F.col(spec.party), F.col("currency")
    allp, allc = F.lit(spec.all_parties), F.lit(ALL_CURRENCIES)
    named = ((p, c), (p, allc), (allp, c), (allp, allc))
    keys = F.array(*(F.struct(F.lit(g).alias("g"), named[g][0].alias("party"), named[g][1].alias("currency")) for g in groupings))
    return sums.select(F.explode(keys).alias("k"), *extra).select("k.*", *extra)


SUMS = ["n", "lag_n", "lag_sum", "lag_squares", "early", "late", "on_time"]


def lag_sums(ledger: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Per invoice the party, currency and payment date, and what it adds to the sums of its profiles."""
    lag = F.col(spec.lag).cast("long")
    values = [F.lit(1), F.when(lag.isNotNull(), 1), lag, lag * lag, F.when(lag < 0, 1), F.when(lag > 0, 1), F.when(lag == 0, 1)]
    return ledger.select(spec.party, "currency", "actual_payment_date",
                         *(F.coalesce(v, F.lit(0)).cast("long").alias(c) for v, c in zip(values, SUMS)))


def payment_days(ledger: DataFrame, spec: LedgerSpec) -> DataFrame:
    """The sums of :func:`lag_sums` per party, currency and payment date, written once for several uses."""
    return checkpointed(lag_sums(ledger, spec).groupBy(spec.party, "currency", "actual_payment_date").agg(
        *(F.sum(c).alias(c) for c in SUMS)))


def sample_deviation(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation from whole-number sums; null below two values."""
    n, total, squares = (c.cast("decimal(18,0)") for c in (n, total, squares))
    return F.when(n > 1, F.sqrt(F.try_divide((n * squares - total * total).cast("double"), (n * (n - 1)).cast("double"))))


def profiles(sums: DataFrame, spec: LedgerSpec, groupings: tuple[int, ...] = GROUPINGS) -> DataFrame:
    """Lag profile per grouping; under ``MIN_ROWS`` invoices only the count and an error."""
    added = expand_groups(sums, spec, SUMS, groupings).groupBy(*KEY).agg(*(F.sum(c).alias(c) for c in SUMS))
    agg = added.select(
        *KEY, F.col("n").alias("total_payments"), F.try_divide("lag_sum", "lag_n").alias("avg"),
        sample_deviation(F.col("lag_n"), F.col("lag_sum"), F.col("lag_squares")).alias("std"),
        F.col("early").alias("_early"), F.col("late").alias("_late"), F.col("on_time").alias("_on"))
    ok = F.col("total_payments") >= MIN_ROWS
    n = F.col("total_payments")
    std = F.col("std")
    return agg.select(
        *KEY,
        "total_payments",
        F.when(ok, F.col("avg")).alias("avg_lag_days"),
        F.when(ok, std).alias("std_lag_days"),
        F.when(ok, F.col("_early") / n).alias("early_rate"),
        F.when(ok, F.col("_late") / n).alias("late_rate"),
        F.when(ok, F.col("_on") / n).alias("on_time_rate"),
        F.when(ok, std / F.greatest(F.abs(F.col("avg")), F.lit(1.0))).alias("consistency"),
        F.when(ok, F.coalesce(F.greatest(F.lit(0.0), 1 - std / F.lit(spec.predictability_scale)), F.lit(0.0)))
        .alias("predictability"),
        F.when(~ok, F.lit("insufficient_data")).alias("error"),
    )


def profile_output(prof: DataFrame, spec: LedgerSpec) -> DataFrame:
    return prof.select(
        F.col("party").alias(spec.party), "currency", "total_payments", "avg_lag_days", "std_lag_days",
        "early_rate", "late_rate", "on_time_rate", "consistency", "predictability", "error")


def usable(prof: DataFrame) -> DataFrame:
    return prof.filter(F.col("error").isNull())


def monthly_patterns(sums: DataFrame, spec: LedgerSpec, prof: DataFrame) -> DataFrame:
    """Lag mean, spread and count by month of actual payment, for profiles with enough invoices."""
    paid = sums.filter(F.col("actual_payment_date").isNotNull()).withColumn("month", F.month("actual_payment_date"))
    moments = ["lag_n", "lag_sum", "lag_squares"]
    agg = expand_groups(paid, spec, ["month", *moments]).groupBy(*KEY, "month").agg(*(F.sum(c).alias(c) for c in moments))
    return agg.join(usable(prof).select(*KEY), KEY, "left_semi").select(
        F.lit(spec.name).alias("ledger"), "party", "currency", F.col("month").cast("int"),
        F.try_divide("lag_sum", "lag_n").alias("mean_lag"), sample_deviation(*(F.col(c) for c in moments)).alias("std_lag"),
        F.col("lag_n").alias("payments"))


def trends(sums: DataFrame, spec: LedgerSpec, prof: DataFrame, months: int = 3) -> DataFrame:
    """Recent versus earlier mean lag around ``latest payment - months``.

    Paid invoices are first reduced to one row per grouping and payment day,
    so the per-grouping window that finds the latest payment runs over days,
    not invoices.
    """
    paid = sums.filter(F.col("actual_payment_date").isNotNull())
    rows = expand_groups(paid, spec, ["lag_sum", "lag_n", "actual_payment_date"])
    daily = rows.groupBy(*KEY, "actual_payment_date").agg(F.sum("lag_sum").alias("s"), F.sum("lag_n").alias("n"))
    w = Window.partitionBy(*KEY)
    cut = daily.withColumn("cutoff", F.add_months(F.max("actual_payment_date").over(w), -months))
    recent = F.col("actual_payment_date") >= F.col("cutoff")
    agg = cut.groupBy(*KEY).agg(
        F.first("cutoff").alias("cutoff"),
        (F.sum("s") / F.sum("n")).alias("overall"),
        (F.sum(F.when(recent, F.col("s"))) / F.sum(F.when(recent, F.col("n")))).alias("recent"),
        (F.sum(F.when(~recent, F.col("s"))) / F.sum(F.when(~recent, F.col("n")))).alias("older"),
    )
    base = usable(prof).select(*KEY).join(agg, KEY, "left")
    ra = F.coalesce("recent", "overall")
    oa = F.coalesce("older", "overall")
    return base.select(
        F.lit(spec.name).alias("ledger"), "party", "currency", "cutoff",
        ra.cast("double").alias("recent_avg_lag"), oa.cast("double").alias("older_avg_lag"),
        (ra - oa).cast("double").alias("trend"))


def insights(prof: DataFrame, trend: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Ordered insight codes on timing, consistency, predictability and trend."""
    p = usable(prof).select(F.lit(spec.name).alias("ledger"), "party", "currency", "avg_lag_days",
                            "consistency", "predictability")
    j = p.join(trend.select("ledger", "party", "currency", "trend"), ["ledger", "party", "currency"], "left")
    avg, cons, pred, tr = F.col("avg_lag_days"), F.col("consistency"), F.col("predictability"), F.col("trend")
    arr = codes(
        F.when(avg < -2, "early").when(avg > spec.late_threshold, "late").otherwise("near_due"),
        F.when(cons < 0.5, "consistent").otherwise("inconsistent"),
        F.when(pred > 0.7, "high_predictability").when(pred > 0.4, "moderate_predictability")
        .otherwise("low_predictability"),
        F.when(tr > 2, "trending_later").when(tr < -2, "trending_earlier"),
    )
    return j.select("ledger", "party", "currency", arr.alias("insights"))


def attach_profile(items: DataFrame, prof: DataFrame, party_col: str, currency_col: str,
                   party_level: str) -> DataFrame:
    """Party-and-currency profile of each item, else the currency-wide one, else none.

    Adds ``profile_level`` and the profile's ``m`` (mean lag), ``s`` (std),
    ``early_rate`` and ``predictability``.  Both lookups are equi-joins on
    profile keys.
    """
    ok = usable(prof)
    cols = [F.col("avg_lag_days").alias("m"), F.col("std_lag_days").alias("s"), "early_rate", "predictability"]
    by_party = ok.filter(F.col("g") == 0).select(
        F.col("party").alias("_pp"), F.col("currency").alias("_pc"),
        F.struct(*cols).alias("_vp"))
    by_ccy = ok.filter(F.col("g") == 2).select(F.col("currency").alias("_cc"), F.struct(*cols).alias("_cp"))
    j = (items.join(by_party, (F.col(party_col) == F.col("_pp")) & (F.col(currency_col) == F.col("_pc")), "left")
         .join(by_ccy, F.col(currency_col) == F.col("_cc"), "left"))
    level = F.when(F.col("_vp").isNotNull(), party_level).when(F.col("_cp").isNotNull(), "currency").otherwise("none")
    chosen = F.coalesce("_vp", "_cp")
    return j.withColumn("profile_level", level).withColumn("_p", chosen).select(
        *items.columns, "profile_level",
        F.col("_p.m").alias("m"), F.col("_p.s").alias("s"),
        F.col("_p.early_rate").alias("early_rate"), F.col("_p.predictability").alias("predictability"))


def timing_forecast(items: DataFrame, date_col: str, as_of: dt.date, prefix: str) -> DataFrame:
    """Expected date and 80%/95% bands from the attached profile (``m``, ``s`` in days)."""
    m, s = F.col("m"), F.col("s")
    known = m.isNotNull() & s.isNotNull()

    def at(offset):
        return F.when(known, add_fractional_days(date_col, offset))

    expected = at(m)
    return items.select(
        "*",
        expected.alias(f"expected_{prefix}_at"),
        at(m - 1.28 * s).alias("lower_80"), at(m + 1.28 * s).alias("upper_80"),
        at(m - 1.96 * s).alias("lower_95"), at(m + 1.96 * s).alias("upper_95"),
        F.col("early_rate").alias("early_probability"),
        F.when(known, days_between_floor(expected, F.lit(as_of))).alias(f"days_to_{prefix}"),
    )


def window_of(days: F.Column) -> F.Column:
    return (F.when(days.isNull(), None).when(days <= 7, "immediate").when(days <= 30, "short_term")
            .when(days <= 90, "medium_term").otherwise("long_term"))


def window_advice(window: F.Column, predictability: F.Column) -> F.Column:
    plan = F.when(window == "immediate", "plan_within_week").when(window == "short_term", "plan_within_month") \
        .when(window == "medium_term", "plan_within_quarter")
    pred = F.when(predictability < 0.5, "low_predictability").otherwise("high_predictability")
    return F.when(window.isNull(), None).otherwise(codes(plan, pred))


def portfolio_forecast(horizon_items: DataFrame, prefix: str, party_col: str, top_name: str, k: int = 5) -> DataFrame:
    """Forecast amounts by Monday week of the expected date, plus an all-horizon row.

    ``horizon_items`` carries ``amount``, ``profile_level``, ``predictability``,
    the party column and ``expected_{prefix}_at``.
    """
    week = monday(F.to_date(F.col(f"expected_{prefix}_at")))
    has_prof = F.col("profile_level") != "none"
    known = F.when(has_prof, F.col("predictability"))
    # Weeks, total and leading parties all come from one table of sums per week and party.
    sums = checkpointed(horizon_items.groupBy(week.alias("week_start"), F.col(party_col).alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.sum(known).alias("p"),
        F.count(known).alias("pn")))
    agg = sums.rollup("week_start").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("payments"),
        money_sum("amount").alias("total_amount"),
        F.coalesce(F.try_divide(F.sum("p"), F.sum("pn")), F.lit(0.0)).alias("mean_predictability"),
        F.grouping_id().alias("_g"),
    ).filter((F.col("_g") == 1) | F.col("week_start").isNotNull())
    per_party = sums.groupBy("name").agg(F.sum("amount").alias("_t"))
    # Global top-k (each partition keeps k rows, then one merge), so only k
    # rows are ever collected into the list.
    best = per_party.orderBy(F.col("_t").desc(), F.col("name").asc()).limit(k)
    top = best.agg(F.transform(
        F.array_sort(F.collect_list(F.struct((-F.col("_t")).alias("k"), F.col("name")))),
        lambda x: x["name"]).alias(top_name)).withColumn("_g", F.lit(1))
    out = agg.join(top, "_g", "left")
    return out.select("week_start", "payments", "total_amount", "mean_predictability",
                      F.when(F.col("_g") == 1, F.col(top_name)).alias(top_name))


def in_horizon(ledger: DataFrame, date_col: str, as_of: dt.date, days_ahead: int) -> DataFrame:
    return ledger.filter(F.col(date_col).between(F.lit(as_of), F.lit(as_of + dt.timedelta(days=days_ahead))))

