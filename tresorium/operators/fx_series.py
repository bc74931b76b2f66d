"""FX series: dense daily calendar, as-of lookups, momentum backtest and model features.

The clean FX table is fixed in size (one row per pair and quoted day), so the
per-pair windows here run over a few thousand rows each.  Everything that
grows with the ledgers (requests, invoices) meets the FX data through an
equi-join on ``(pair, day)`` against the dense calendar rather than through a
range or as-of join: with one row per calendar day, "the latest quote on or
before a date" is simply the row of ``least(date, last_day)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tresorium.functions.columns import clamp

# Lags, rolling windows and change horizons of the rate-model features, in
# feature order.
LAGS = [1, 2, 3, 5, 7, 14, 21, 30]
WINDOWS = [7, 30]
CHANGES = [1, 7, 30]
MOMENTA = [7, 30]
FEATURE_NAMES = (
    [f"lag_{k}d" for k in LAGS]
    + [f"rolling_mean_{w}d" for w in WINDOWS]
    + [f"rolling_std_{w}d" for w in WINDOWS]
    + [f"pct_change_{k}d" for k in CHANGES]
    + [f"momentum_{k}d" for k in MOMENTA]
    + [f"volatility_{w}d" for w in WINDOWS]
)
MIN_CALENDAR_ROWS = 30

# Two-sided normal quantiles for the supported confidence levels.
Z_BY_LEVEL = {0.80: 1.28, 0.90: 1.645, 0.95: 1.96, 0.99: 2.576}


def z_value(level: F.Column) -> F.Column:
    expr = None
    for lvl, z in Z_BY_LEVEL.items():
        cond = F.abs(level - F.lit(lvl)) < F.lit(1e-9)
        expr = F.when(cond, F.lit(z)) if expr is None else expr.when(cond, F.lit(z))
    return expr


def valid_level(level: F.Column) -> F.Column:
    return z_value(level).isNotNull()


def _by_pair(order: str = "date") -> Window:
    return Window.partitionBy("currency_pair").orderBy(order)


def dense_days(clean: DataFrame, carry: list[str]) -> DataFrame:
    """One row per pair and calendar day from its first to its last clean date.

    Each day carries the columns ``carry`` of the latest clean row dated on or
    before it, plus ``src_date`` (that row's date).
    """
    w = _by_pair()
    nxt = F.lead("date").over(w)
    spans = clean.select("currency_pair", F.col("date").alias("src_date"), *carry,
                         F.coalesce(F.date_sub(nxt, 1), F.col("date")).alias("_end"))
    return spans.select("*", F.explode(F.sequence("src_date", "_end")).alias("date")).drop("_end")


def asof_lookup_table(clean: DataFrame) -> DataFrame:
    """Per pair and calendar day: the latest non-null rate dated on or before it, and its date."""
    nonnull = clean.withColumn("rate_date", F.when(F.col("rate").isNotNull(), F.col("date")))
    days = dense_days(nonnull, ["rate", "rate_date"])
    w = _by_pair().rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "currency_pair", "date",
        F.last("rate_date", ignorenulls=True).over(w).alias("rate_date"),
        F.last("rate", ignorenulls=True).over(w).alias("rate"),
    )


def pair_spans(table: DataFrame) -> DataFrame:
    """First and last day of each pair in a per-day table."""
    return table.groupBy("currency_pair").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))


def daily_calendar(clean: DataFrame) -> DataFrame:
    """Dense daily calendar of pairs with at least 30 clean rows.

    ``rate`` and ``volatility_30d`` come from the latest clean row on or before
    the day, NULLs replaced by the latest earlier non-null value; ``i`` is the
    zero-based day index within the pair.
    """
    counts = clean.groupBy("currency_pair").agg(F.count(F.lit(1)).alias("_n"))
    kept = clean.join(counts.filter(F.col("_n") >= MIN_CALENDAR_ROWS), "currency_pair", "left_semi")
    days = dense_days(kept, ["rate", "volatility_30d"])
    w = _by_pair()
    filled = w.rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "currency_pair", "date",
        F.last("rate", ignorenulls=True).over(filled).alias("rate"),
        F.last("volatility_30d", ignorenulls=True).over(filled).alias("volatility_30d"),
        (F.col("date") == F.col("src_date")).alias("is_quoted"),
        (F.row_number().over(w) - 1).alias("i"),
    )


def rate_asof(requests: DataFrame, clean: DataFrame, date_col: str = "prediction_date") -> DataFrame:
    """Latest non-null clean rate of the request's exact pair dated on or before ``date_col``.

    Adds ``rate_date`` and ``rate`` (NULL before the first quote or for an
    unquoted pair).  No staleness limit and no inversion.
    """
    table = asof_lookup_table(clean)
    spans = pair_spans(table)
    req = requests.join(spans, "currency_pair", "left").withColumn(
        "_day", F.when(F.col(date_col) >= F.col("first_day"), F.least(F.col(date_col), F.col("last_day"))))
    looked = req.join(table.select("currency_pair", F.col("date").alias("_day"), "rate_date", "rate"),
                      ["currency_pair", "_day"], "left")
    return looked.drop("_day", "first_day", "last_day")


def momentum_backtest(calendar: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Hit rate of "yesterday's direction continues for ``days_ahead`` days" per pair."""
    w = _by_pair()
    r = F.col("rate")
    up_prev = F.coalesce(r > F.lag("rate").over(w), F.lit(False))
    fut = F.lead("rate", days_ahead).over(w)
    up_next = F.coalesce(fut > r, F.lit(False))
    marked = calendar.select(
        "currency_pair", "volatility_30d",
        ((F.col("i") >= 30) & fut.isNotNull()).alias("trial"),
        (up_prev == up_next).alias("hit"),
    )
    agg = marked.groupBy("currency_pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("trial").alias("trials"),
        F.count_if(F.col("trial") & F.col("hit")).alias("hits"),
        F.avg("volatility_30d").alias("mean_volatility"),
    )
    bad = F.col("n") < days_ahead + 30
    return agg.select(
        "currency_pair",
        F.lit(days_ahead).cast("int").alias("days_ahead"),
        F.when(~bad, F.col("trials")).alias("trials"),
        F.when(~bad, F.col("hits")).alias("hits"),
        F.when(~bad, F.when(F.col("trials") == 0, F.lit(0.0)).otherwise(F.col("hits") / F.col("trials")))
        .alias("hit_rate"),
        F.when(~bad, F.col("mean_volatility")).alias("mean_volatility"),
        F.when(bad, F.lit("insufficient_data")).alias("error"),
    )


def _full(frame_count: F.Column, n: int, value: F.Column) -> F.Column:
    return F.when(frame_count == n, value)


def feature_columns(calendar: DataFrame) -> DataFrame:
    """Per pair and day index ``i >= 30``: the 19 features as an array, plus ``rate`` and ``i``.

    A feature whose window holds a NULL rate is NULL.
    """
    w = _by_pair()
    r = F.col("rate")
    lags = {k: F.lag("rate", k).over(w) for k in LAGS + [k for k in CHANGES if k not in LAGS]}
    means, stds = {}, {}
    for n in WINDOWS:
        frame = w.rowsBetween(-(n - 1), 0)
        cnt = F.count("rate").over(frame)
        means[n] = _full(cnt, n, F.avg("rate").over(frame))
        stds[n] = _full(cnt, n, F.stddev_samp("rate").over(frame))
    pct = {k: F.try_divide(r, lags[k]) - F.lit(1.0) for k in CHANGES}
    feats = (
        [lags[k] for k in LAGS]
        + [means[n] for n in WINDOWS]
        + [stds[n] for n in WINDOWS]
        + [pct[k] for k in CHANGES]
        + [pct[k] for k in MOMENTA]
        + [F.try_divide(stds[n], means[n]) for n in WINDOWS]
    )
    out = calendar.select("currency_pair", "date", "rate", "i", F.array(*feats).alias("features"))
    return out.filter(F.col("i") >= 30)


def features(calendar: DataFrame, horizon: int = 7) -> DataFrame:
    """The 19 features and the forward return over ``horizon`` days."""
    w = _by_pair()
    target = F.try_divide(F.lead("rate", horizon).over(w), F.col("rate")) - F.lit(1.0)
    with_t = calendar.withColumn("target", target)
    f = feature_columns(calendar)
    return f.join(with_t.select("currency_pair", "date", "target"), ["currency_pair", "date"]).select(
        "currency_pair", "date", "features", "target")


def all_present(arr: F.Column) -> F.Column:
    return F.forall(arr, lambda x: x.isNotNull())


def training_sets(feature_rows: DataFrame, calendar: DataFrame, keys: DataFrame,
                  test_share: float = 0.2, min_days: int = 60, min_rows: int = 30) -> DataFrame:
    """Standardised, time-ordered train/test splits per ``(currency_pair, as_of, horizon)``.

    ``feature_rows`` comes from :func:`feature_columns`; ``keys`` has
    ``currency_pair, as_of, horizon``.  Rows are the feature days with
    ``date + horizon <= as_of`` whose target and 19 features are all known;
    a key needs ``min_days`` calendar days up to ``as_of`` and ``min_rows``
    such rows.  The last ``ceil(test_share * n)`` rows are the test split.
    Scaling uses the training rows' mean and population standard deviation
    (a zero deviation only centres).
    """
    key = ["currency_pair", "as_of", "horizon"]
    spans = pair_spans(calendar)
    days_ok = (keys.join(spans, "currency_pair")
               .filter(F.datediff(F.least("as_of", "last_day"), "first_day") + 1 >= min_days)
               .select(*key))
    future = calendar.select("currency_pair", F.col("date").alias("_tdate"), F.col("rate").alias("_future"))
    rows = (days_ok.join(feature_rows, "currency_pair")
            .filter(F.date_add("date", F.col("horizon")) <= F.col("as_of"))
            .withColumn("_tdate", F.date_add("date", F.col("horizon")))
            .join(future, ["currency_pair", "_tdate"])
            .select(*key, "date", "features",
                    (F.try_divide(F.col("_future"), F.col("rate")) - F.lit(1.0)).alias("target")))
    rows = rows.filter(F.col("target").isNotNull() & all_present(F.col("features")))
    wk = Window.partitionBy(*key)
    split = (rows.withColumn("_rn", F.row_number().over(wk.orderBy("date")))
             .withColumn("_n", F.count(F.lit(1)).over(wk))
             .filter(F.col("_n") >= min_rows))
    n = F.col("_n")
    split = split.withColumn(
        "split", F.when(F.col("_rn") > n - F.ceil(n * F.lit(test_share)), "test").otherwise("train"))
    nf = len(FEATURE_NAMES)
    stats = split.filter(F.col("split") == "train").groupBy(*key).agg(
        F.array(*[F.avg(F.col("features")[j]) for j in range(nf)]).alias("train_mean"),
        F.array(*[F.stddev_pop(F.col("features")[j]) for j in range(nf)]).alias("train_std"),
    )
    return split.join(stats, key).select(
        *key, "date", "split", "features", scale(F.col("features")).alias("scaled"), "target",
        "train_mean", "train_std")


def scale(x: F.Column) -> F.Column:
    """z-scores against ``train_mean`` / ``train_std`` columns; a zero deviation only centres."""
    m, s = F.col("train_mean"), F.col("train_std")
    return F.transform(x, lambda v, j: F.when(s[j] == 0, v - m[j]).otherwise((v - m[j]) / s[j]))


def anchor(requests: DataFrame, calendar: DataFrame, date_col: str, days_col: str | None = None) -> DataFrame:
    """Attach the calendar anchor of each request: the last calendar day on or before ``date_col``.

    Adds ``anchor_day``, ``calendar_days`` (days up to the anchor), ``r`` (its
    rate), ``r30`` (rate 30 days earlier) and ``vol`` (its volatility).
    """
    spans = pair_spans(calendar)
    cal = calendar.select("currency_pair", F.col("date").alias("anchor_day"), F.col("rate").alias("r"),
                          F.col("volatility_30d").alias("vol"))
    back = calendar.select("currency_pair", F.col("date").alias("_d30"), F.col("rate").alias("r30"))
    req = requests.join(spans, "currency_pair", "left").withColumn(
        "anchor_day", F.when(F.col(date_col) >= F.col("first_day"), F.least(F.col(date_col), F.col("last_day"))))
    req = req.withColumn("calendar_days", F.coalesce(F.datediff("anchor_day", "first_day") + 1, F.lit(0)))
    out = (req.join(cal, ["currency_pair", "anchor_day"], "left")
           .withColumn("_d30", F.date_sub("anchor_day", 30))
           .join(back, ["currency_pair", "_d30"], "left"))
    return out.drop("_d30", "first_day", "last_day")


def drift_forecast(h: F.Column) -> F.Column:
    """Stand-in forecast: the last 30 days' drift carried ``h`` days forward."""
    return F.when(F.col("r30").isNull(), F.col("r")).otherwise(
        F.col("r") + h * (F.col("r") - F.col("r30")) / F.lit(30.0))


def adjusted_volatility(vol: F.Column, h: F.Column) -> F.Column:
    return F.coalesce(vol, F.lit(0.01)) * F.sqrt(h.cast("double") / F.lit(30.0))


def forecast_confidence(mean_error: F.Column, adj_vol: F.Column) -> F.Column:
    raw = F.lit(0.6) * F.greatest(F.lit(0.0), 1 - 10 * mean_error) + F.lit(0.4) * F.greatest(F.lit(0.0), 1 - 50 * adj_vol)
    return clamp(raw, 0.0, 1.0)


def confidence_band(conf: F.Column) -> F.Column:
    return F.when(conf > 0.7, "high").when(conf > 0.4, "medium").otherwise("low")


def valid_requests(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    """Requests with a valid horizon and level and 30 calendar days of history, anchored."""
    h = F.col("days_ahead")
    ok = requests.filter(h.between(1, 30) & valid_level(F.col("confidence_level")))
    a = anchor(ok, calendar, "prediction_date")
    return a.filter(F.col("calendar_days") >= MIN_CALENDAR_ROWS)


def drift_bands(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    a = valid_requests(requests, calendar)
    h = F.col("days_ahead")
    p = drift_forecast(h)
    v = adjusted_volatility(F.col("vol"), h)
    z = z_value(F.col("confidence_level"))
    return a.select(
        "request_id", F.col("r").alias("current_rate"), p.alias("predicted_rate"), v.alias("adjusted_volatility"),
        (p - z * v * F.col("r")).alias("lower_bound"), (p + z * v * F.col("r")).alias("upper_bound"))


def drift_confidence(requests: DataFrame, calendar: DataFrame, mean_error: float = 0.02) -> DataFrame:
    a = valid_requests(requests, calendar)
    v = adjusted_volatility(F.col("vol"), F.col("days_ahead"))
    e = F.lit(mean_error)
    conf = forecast_confidence(e, v)
    return a.select("request_id", v.alias("adjusted_volatility"), e.alias("mean_error"),
                    conf.alias("prediction_confidence"), confidence_band(conf).alias("confidence_band"))


def delay_signal(change_pct: F.Column, threshold: float = 0.1) -> dict[str, F.Column]:
    fav = change_pct > threshold
    return {
        "is_delay_favorable": fav,
        "expected_improvement_pct": F.when(fav, change_pct).otherwise(F.lit(0.0)),
    }


def drift_delay_signal(requests: DataFrame, calendar: DataFrame) -> DataFrame:
    a = valid_requests(requests, calendar)
    p = drift_forecast(F.col("days_ahead"))
    change = F.lit(100.0) * (p - F.col("r")) / F.col("r")
    sig = delay_signal(F.col("rate_change_pct"))
    return a.withColumn("rate_change_pct", change).select(
        "request_id", "rate_change_pct", sig["is_delay_favorable"].alias("is_delay_favorable"),
        sig["expected_improvement_pct"].alias("expected_improvement_pct"),
        F.when(F.col("rate_change_pct") > 0, "appreciation").otherwise("depreciation").alias("direction"),
        F.when(sig["is_delay_favorable"], "delay_favourable").otherwise("delay_not_recommended").alias("reason_code"))


def usd_pair_map(quotes: DataFrame, base: str = "USD") -> DataFrame:
    """Per currency, the pair that prices it against ``base``: ``base/c`` if quoted, else ``c/base``.

    ``inverse`` is true for ``base/c`` (amount in c is divided by the rate).
    """
    pairs = quotes.select("currency_pair").distinct().filter(F.instr("currency_pair", "/") > 0)
    b = F.substring_index("currency_pair", "/", 1)
    q = F.expr("substring(currency_pair, instr(currency_pair, '/') + 1)")
    cand = pairs.select(
        F.when(b == base, q).when(q == base, b).alias("currency"),
        "currency_pair",
        (b == base).alias("inverse"),
    ).filter(F.col("currency").isNotNull() & (F.col("currency") != base))
    return cand.groupBy("currency").agg(F.max(F.struct("inverse", "currency_pair")).alias("p")).select(
        "currency", F.col("p.currency_pair").alias("fx_pair"), F.col("p.inverse").alias("inverse"))


def usd_equivalent(ledger: DataFrame, quotes: DataFrame, clean: DataFrame, date_col: str = "issue_date") -> DataFrame:
    """Each invoice in US dollars at the latest rate on or before ``date_col``."""
    pmap = usd_pair_map(quotes)
    inv = ledger.select("invoice_id", "currency", "amount", date_col).join(pmap, "currency", "left")
    looked = rate_asof(inv.withColumnRenamed("fx_pair", "currency_pair"), clean, date_col)
    is_usd = F.col("currency") == "USD"
    amt = F.col("amount").cast("double")
    has = F.col("rate").isNotNull()
    usd = F.when(is_usd, amt).when(has & F.col("inverse"), amt / F.col("rate")).when(has, amt * F.col("rate"))
    return looked.select(
        "invoice_id", "currency", "amount",
        F.when(~is_usd & has, F.col("currency_pair")).alias("fx_pair"),
        F.when(is_usd, F.col(date_col)).when(has, F.col("rate_date")).alias("fx_date"),
        usd.alias("usd_amount"),
    )

def usd_factors(days: DataFrame, quotes: DataFrame, clean: DataFrame) -> DataFrame:
    """``(currency, date)`` rows with ``factor``, what one unit was worth in US dollars; null without a rate."""
    looked = rate_asof(days.join(usd_pair_map(quotes), "currency", "left").withColumnRenamed("fx_pair", "currency_pair"), clean, "date")
    factor = F.when(F.col("currency") == "USD", F.lit(1.0)).when(F.col("inverse"), F.try_divide(F.lit(1.0), F.col("rate"))).otherwise(F.col("rate"))
    return looked.select("currency", "date", factor.alias("factor"))


def drift_curve(calendar: DataFrame, as_of: dt.date, steps: int = 30, mean_error: float = 0.02) -> DataFrame:
    """Stand-in forecast curve at ``as_of`` for every pair with 30 calendar days of history.

    Rows ``(currency_pair, step, current_rate, predicted_rate, mean_error,
    volatility)`` for steps 1 to ``steps``, the prediction carrying the last
    30 days' drift forward.
    """
    pairs = calendar.select("currency_pair").distinct().withColumn("as_of", F.lit(as_of))
    a = anchor(pairs, calendar, "as_of").filter(F.col("calendar_days") >= MIN_CALENDAR_ROWS)
    return a.select("currency_pair", "r", "r30", "vol", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")) \
        .select("currency_pair", "step", F.col("r").alias("current_rate"),
                drift_forecast(F.col("step")).alias("predicted_rate"),
                F.lit(mean_error).alias("mean_error"), F.col("vol").alias("volatility"))


def open_exposure(ap: DataFrame, ar: DataFrame, quotes: DataFrame, clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Payables and receivables open at ``as_of`` per currency, netted and valued in US dollars.

    An item is open if it was issued by ``as_of`` and not paid by then.
    Each ledger is first reduced to one row per currency; only those rows meet
    the rate lookup, at the latest rate on or before ``as_of``.
    """
    paid = F.col("actual_payment_date")
    is_open = (F.col("issue_date") <= F.lit(as_of)) & (paid.isNull() | (paid > F.lit(as_of)))
    open_ap = ap.filter(is_open).groupBy("currency").agg(
        F.sum("amount").alias("open_payables"), F.count(F.lit(1)).alias("open_payable_count"))
    open_ar = ar.filter(is_open).groupBy("currency").agg(
        F.sum("amount").alias("open_receivables"), F.count(F.lit(1)).alias("open_receivable_count"))
    z = F.lit(0).cast("decimal(28,2)")
    both = open_ap.join(open_ar, "currency", "full").select(
        "currency",
        F.coalesce("open_payables", z).cast("decimal(28,2)").alias("open_payables"),
        F.coalesce("open_receivables", z).cast("decimal(28,2)").alias("open_receivables"),
        F.coalesce("open_payable_count", F.lit(0)).alias("open_payable_count"),
        F.coalesce("open_receivable_count", F.lit(0)).alias("open_receivable_count"),
    ).withColumn("net_exposure", (F.col("open_receivables") - F.col("open_payables")).cast("decimal(29,2)"))
    pmap = usd_pair_map(quotes)
    looked = rate_asof(both.join(pmap, "currency", "left").withColumnRenamed("fx_pair", "currency_pair")
                       .withColumn("as_of", F.lit(as_of)), clean, "as_of")
    is_usd = F.col("currency") == "USD"
    has = F.col("rate").isNotNull()

    def usd(c):
        v = F.col(c).cast("double")
        return F.when(is_usd, v).when(has & F.col("inverse"), v / F.col("rate")).when(has, v * F.col("rate"))

    return looked.select(
        "currency", "open_payables", "open_receivables", "net_exposure", "open_payable_count",
        "open_receivable_count", F.when(~is_usd & has, F.col("currency_pair")).alias("fx_pair"),
        F.when(~is_usd & has, F.col("rate_date")).alias("fx_date"),
        usd("open_payables").alias("open_payables_usd"), usd("open_receivables").alias("open_receivables_usd"),
        usd("net_exposure").alias("net_exposure_usd"))


def hedges(exposures: DataFrame, risk_tolerance: float) -> DataFrame:
    """Share and amount of each net exposure to hedge, so that a move to either band loses no more than tolerated.

    Rows hold ``currency, net_exposure, fx_pair, inverse, current_rate, lower_bound, upper_bound``;
    ``inverse`` says that the rate is the price of a US dollar.  The loss is the larger fall in the
    exposure's US-dollar value, in percent of its absolute value.
    """
    now = F.col("current_rate")

    def loss(bound: str) -> F.Column:
        value_ratio = F.when(F.col("inverse"), now / F.col(bound)).otherwise(F.col(bound) / now)
        return F.lit(100.0) * F.signum(F.col("net_exposure").cast("double")) * (1 - value_ratio)

    known = now.isNotNull()
    worst = F.greatest(F.lit(0.0), loss("lower_bound"), loss("upper_bound"))
    ratio = F.when(F.col("loss_pct") > 0, F.greatest(F.lit(0.0), 1 - risk_tolerance / F.col("loss_pct"))).otherwise(0.0)
    return (exposures.withColumn("loss_pct", F.when(known, worst))
            .withColumn("hedge_ratio", F.when(known, ratio))
            .select("currency", "net_exposure", "fx_pair", "current_rate", "lower_bound", "upper_bound", "loss_pct",
                    "hedge_ratio", (F.col("hedge_ratio") * F.col("net_exposure").cast("double")).alias("hedge_amount")))
