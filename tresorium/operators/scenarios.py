"""What-if comparison of payment strategies over the payables of a horizon.

A scenario reschedules every invoice of one shared horizon by a delay that
depends on its strategy:

* ``current``: the invoice's own historical lag (NULL when unpaid);
* ``optimized``: the delay of the best scored payment option;
* ``delay_all``: ``int(30 * risk_tolerance)`` days;
* ``pay_early``: ``-int(10 * (1 - risk_tolerance))`` days;
* ``custom``: no delay.

The metrics never pair every scenario with every invoice.  Invoices are
reduced once per *delay source*: constant delays work on daily
(due date, currency) totals, shifted per scenario, while the two
invoice-dependent sources (``current`` and ``optimized``) are aggregated once
and joined to the scenarios by strategy.  Only :func:`schedule`, whose output
is by definition one row per scenario and invoice, materialises the product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tresorium.functions.columns import codes, monday
from tresorium.session import checkpointed

KNOWN = ["current", "optimized", "delay_all", "pay_early", "custom"]
INVOICE_SOURCES = ["current", "optimized"]

# Strategy constant averaged into the confidence score.
STRATEGY_CONFIDENCE = {"optimized": 1.0, "current": 0.8, "delay_all": 0.6, "pay_early": 0.6, "custom": 0.5}


#: Ready-made strategies: name, description, payment strategy, hedged share, horizon in days, risk tolerance.
PRESETS = (
    ("current_behavior", "Pay as late or early as before", "current", 0.5, 90, 0.5),
    ("ai_optimized", "Pay on the recommended dates", "optimized", 0.3, 90, 0.6),
    ("conservative_delay", "Delay everything a little, mostly hedged", "delay_all", 0.8, 90, 0.3),
    ("aggressive_delay", "Delay everything a lot, hardly hedged", "delay_all", 0.2, 90, 0.8),
    ("early_payment", "Pay everything early", "pay_early", 0.6, 90, 0.2),
)
SCENARIO_SCHEMA = ("name string, description string, payment_strategy string, fx_hedging_level double, "
                   "time_horizon_days int, risk_tolerance double")


@dataclass(frozen=True)
class Rates:
    annual_capital_rate: float = 0.05
    fixed_netting_pct: float = 30.0
    other_strategy_confidence: float = 0.7


def constant_delay(strategy: F.Column, tolerance: F.Column) -> F.Column:
    t = tolerance.cast("double")
    return (F.when(strategy == "delay_all", (F.lit(30.0) * t).cast("int"))
            .when(strategy == "pay_early", -(F.lit(10.0) * (F.lit(1.0) - t)).cast("int"))
            .when(strategy == "custom", F.lit(0)))


def known(scenarios: DataFrame) -> DataFrame:
    return scenarios.filter(F.col("payment_strategy").isin(KNOWN))


def horizon_invoices(ap: DataFrame, optimized: DataFrame) -> DataFrame:
    """Horizon invoices with their lag and the optimized delay, confidence and FX change."""
    opt = optimized.select("invoice_id", F.col("delay").alias("opt_delay"), F.col("confidence").alias("opt_conf"),
                           F.col("fx_change_pct").alias("opt_fx"))
    return ap.select("invoice_id", "currency", "amount", "due_date", F.col("payment_lag_days").alias("lag")) \
        .join(opt, "invoice_id", "left") \
        .withColumn("opt_delay", F.coalesce("opt_delay", "lag")) \
        .withColumn("opt_conf", F.coalesce("opt_conf", F.lit(0.5))) \
        .withColumn("opt_fx", F.coalesce("opt_fx", F.lit(0.0)))


def schedule(inv: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One row per known scenario and invoice with its delay and new payment date."""
    sc = known(scenarios).select(F.col("name").alias("scenario"), "payment_strategy", "risk_tolerance")
    s = F.col("payment_strategy")
    delay = (F.when(s == "current", F.col("lag")).when(s == "optimized", F.col("opt_delay"))
             .otherwise(constant_delay(s, F.col("risk_tolerance"))))
    # The scenario table is a short list of strategies; the product is the output itself.
    return inv.crossJoin(sc).select(
        "scenario", "invoice_id", "currency", "amount", "due_date", delay.cast("int").alias("delay"),
        F.date_add("due_date", delay.cast("int")).alias("new_payment_date"))


def _source_keys(scenarios: DataFrame) -> DataFrame:
    """Per known scenario: its delay source and, for constant strategies, the delay."""
    s = F.col("payment_strategy")
    return known(scenarios).select(
        F.col("name").alias("scenario"), "payment_strategy", "fx_hedging_level",
        F.when(s.isin(INVOICE_SOURCES), s).otherwise(F.lit("constant")).alias("source"),
        constant_delay(s, F.col("risk_tolerance")).alias("d"))


def metrics(inv: DataFrame, scenarios: DataFrame, ar: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Per known scenario: the what-if metrics, from per-source aggregates."""
    amt = F.col("amount").cast("double")
    base = inv.agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("S_dec"),
                   F.count_distinct("currency").alias("currencies"))

    def source(name: str, delay: str, with_opt: bool) -> DataFrame:
        d = F.col(delay)
        m = F.when(F.col("currency") != "USD", 1 + F.col("opt_fx") / 100.0).otherwise(1.0)
        return inv.agg(
            F.sum(d).alias("sum_delay"), F.count(d).alias("cnt_delay"),
            F.sum(F.when(d > 0, amt * d)).alias("cap"),
            # Without a rate effect the exact decimal sum keeps equal scenarios equal to the last digit.
            (F.sum(amt * m) if with_opt else F.sum("amount").cast("double")).alias("Sm"),
            (F.avg("opt_conf") if with_opt else F.lit(None).cast("double")).alias("conf"),
        ).withColumn("source", F.lit(name))

    per_source = source("current", "lag", False).unionByName(source("optimized", "opt_delay", True))
    keys = _source_keys(scenarios)
    j = keys.join(per_source, "source", "left").crossJoin(base)
    S = F.col("S_dec").cast("double")
    n = F.col("n")
    const = F.col("source") == "constant"
    sum_delay = F.when(const, F.col("d") * n).otherwise(F.col("sum_delay"))
    cnt_delay = F.when(const, n).otherwise(F.col("cnt_delay"))
    mean_delay = F.when(cnt_delay > 0, sum_delay / cnt_delay)
    cap = F.when(const, F.when(F.col("d") > 0, S * F.col("d")).otherwise(0.0)).otherwise(F.coalesce("cap", F.lit(0.0)))
    Sm = F.when(const, S).otherwise(F.col("Sm"))
    hedge = F.col("fx_hedging_level")
    pos = S > 0
    has = n > 0
    conf_a = F.when(F.col("payment_strategy") == "optimized", F.col("conf")).otherwise(
        F.lit(rates.other_strategy_confidence))
    conf_b = F.create_map(*[x for k, v in STRATEGY_CONFIDENCE.items() for x in (F.lit(k), F.lit(v))])[
        F.col("payment_strategy")]
    risk = F.lit(100.0) * (1 - hedge) * (F.least(F.coalesce(mean_delay, F.lit(0.0)) / 30.0, F.lit(1.0))
                                         + F.col("currencies") / 5.0) / 2
    out = j.select(
        "scenario", "payment_strategy", "fx_hedging_level",
        n.alias("payments"),
        F.coalesce(F.col("S_dec"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        mean_delay.cast("double").alias("avg_delay"),
        F.when(pos & has, F.lit(100.0) * ((1 - hedge) * Sm - S) / S).otherwise(0.0).alias("fx_savings_pct"),
        F.when(pos & has, F.lit(100.0) * (1 - hedge) * (Sm - S) / S).otherwise(0.0).alias("unhedged_fx_change_pct"),
        F.when(has, cap * rates.annual_capital_rate / 365.0).otherwise(0.0).alias("working_capital_cost"),
        F.when(pos, F.lit(rates.fixed_netting_pct)).otherwise(0.0).alias("netting_efficiency"),
        F.when(has, F.col("currencies")).otherwise(F.lit(0)).cast("long").alias("currencies"),
        F.when(has, risk).otherwise(0.0).alias("risk_exposure"),
        F.when(has, (conf_a + conf_b) / 2).otherwise(0.0).alias("confidence_score"),
    )
    weekly = weekly_outflows(inv, scenarios)
    cash = cash_flow_stats(weekly, scenarios)
    net = measured_netting(weekly, ar)
    return out.join(cash, "scenario", "left").join(net, "scenario", "left").withColumn(
        "measured_netting_pct", F.coalesce("measured_netting_pct", F.lit(0.0)))


def weekly_outflows(inv: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per known scenario, Monday week of the new payment date and currency: summed outflow.

    Constant delays shift daily (due date, currency) totals; the two
    invoice-dependent sources aggregate their own new dates once.
    """
    keys = _source_keys(scenarios)
    daily = inv.groupBy("due_date", "currency").agg(F.sum("amount").alias("o"))
    const = keys.filter(F.col("source") == "constant").select("scenario", "d")
    # Daily totals of the horizon times the constant-delay scenarios: both sides are small.
    shifted = daily.crossJoin(const).select(
        "scenario", monday(F.date_add("due_date", F.col("d"))).alias("week"), "currency", "o")
    per_inv = []
    for src, col in (("current", "lag"), ("optimized", "opt_delay")):
        agg = inv.filter(F.col(col).isNotNull()).groupBy(
            monday(F.date_add("due_date", F.col(col))).alias("week"), "currency").agg(F.sum("amount").alias("o")) \
            .withColumn("source", F.lit(src))
        per_inv.append(agg)
    inv_side = per_inv[0].unionByName(per_inv[1]).join(
        keys.filter(F.col("source") != "constant").select("scenario", "source"), "source").drop("source")
    return shifted.unionByName(inv_side.select("scenario", "week", "currency", "o")) \
        .groupBy("scenario", "week", "currency").agg(F.sum("o").alias("o"))


def cash_flow_stats(weekly: DataFrame, scenarios: DataFrame) -> DataFrame:
    per_week = weekly.groupBy("scenario", "week").agg(F.sum("o").alias("w"))
    stats = per_week.groupBy("scenario").agg(
        F.max("w").alias("peak_weekly_outflow"), F.stddev_samp(F.col("w").cast("double")).alias("_sd"),
        F.avg(F.col("w").cast("double")).alias("_mean"), F.count(F.lit(1)).alias("weeks_covered"))
    vol = F.when(F.col("weeks_covered") == 1, None).when(F.col("_mean") > 0, F.col("_sd") / F.col("_mean")) \
        .otherwise(F.lit(0.0))
    return stats.select("scenario", F.col("peak_weekly_outflow").cast("decimal(28,2)").alias("peak_weekly_outflow"),
                        vol.alias("cash_flow_volatility"), F.col("weeks_covered").cast("int").alias("weeks_covered"))


def measured_netting(weekly: DataFrame, ar: DataFrame) -> DataFrame:
    """Share of weekly same-currency outflows that receivables of the same week could offset."""
    inflow = ar.groupBy(monday("expected_payment_date").alias("week"), "currency").agg(F.sum("amount").alias("i"))
    j = weekly.join(inflow, ["week", "currency"], "left")
    i = F.coalesce(F.col("i"), F.lit(0))
    agg = j.groupBy("scenario").agg(F.sum(F.least(F.col("o"), i)).alias("_off"), F.sum("o").alias("_o"))
    return agg.select("scenario", F.when(F.col("_o") > 0, F.lit(100.0) * F.col("_off").cast("double")
                                         / F.col("_o").cast("double")).otherwise(0.0).alias("measured_netting_pct"))


def with_cash_defaults(m: DataFrame) -> DataFrame:
    """Scenarios without dated rows: no peak, volatility 0, no weeks."""
    return m.withColumn("cash_flow_volatility",
                        F.when(F.col("weeks_covered").isNull(), F.lit(0.0)).otherwise(F.col("cash_flow_volatility"))) \
        .withColumn("weeks_covered", F.coalesce("weeks_covered", F.lit(0)))


def comparison(m: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One row per scenario; empty or unknown scenarios get zeros and an error."""
    all_sc = scenarios.select(F.col("name").alias("scenario"), "payment_strategy")
    j = all_sc.join(m.drop("payment_strategy"), "scenario", "left")
    unknown = ~F.col("payment_strategy").isin(KNOWN)
    empty = F.coalesce(F.col("payments"), F.lit(0)) == 0
    err = F.when(unknown, "unknown_strategy").when(empty, "no_payments")
    bad = err.isNotNull()

    def z(c, zero=0.0):
        return F.when(bad, F.lit(zero)).otherwise(F.col(c))

    return j.select(
        "scenario",
        F.when(bad, F.lit(0)).otherwise(F.col("payments")).cast("long").alias("payments"),
        F.when(bad, F.lit(0).cast("decimal(28,2)")).otherwise(F.col("total_amount")).alias("total_amount"),
        z("avg_delay").cast("double").alias("avg_delay"),
        z("fx_savings_pct").alias("fx_savings_pct"),
        z("working_capital_cost").alias("working_capital_cost"),
        z("netting_efficiency").alias("netting_efficiency"),
        z("risk_exposure").alias("risk_exposure"),
        z("confidence_score").alias("confidence_score"),
        F.when(bad, F.lit(0.0)).otherwise(F.col("cash_flow_volatility")).alias("cash_flow_volatility"),
        err.alias("error"),
    )


def advice(cmp: DataFrame) -> DataFrame:
    fx, cost = F.col("fx_savings_pct"), F.col("working_capital_cost")
    risk, net, conf = F.col("risk_exposure"), F.col("netting_efficiency"), F.col("confidence_score")
    arr = codes(
        F.when(fx > 0.5, "fx_savings").when(fx < -0.5, "fx_losses"),
        F.when(cost > 1000, "capital_cost"),
        F.when(risk > 70, "high_risk").when(risk < 30, "low_risk"),
        F.when(net > 40, "good_netting"),
        F.when(conf < 0.6, "low_confidence"),
    )
    return cmp.select("scenario", F.when(F.col("error").isNotNull(), F.array(F.lit("no_payments")))
                      .when(F.size(arr) == 0, F.array(F.lit("completed"))).otherwise(arr).alias("advice"))


def best(cmp: DataFrame) -> DataFrame:
    """Best FX effect, lowest risk, highest confidence and lowest cost; ties to the first name."""
    name = F.col("scenario")
    return cmp.agg(
        F.min_by(name, F.struct(-F.col("fx_savings_pct"), name)).alias("best_fx"),
        F.min_by(name, F.struct(F.col("risk_exposure"), name)).alias("lowest_risk"),
        F.min_by(name, F.struct(-F.col("confidence_score"), name)).alias("most_confident"),
        F.min_by(name, F.struct(F.col("working_capital_cost"), name)).alias("cheapest"),
    )


def optimized_from_best(best_rows: DataFrame) -> DataFrame:
    """``(invoice_id, delay, confidence, fx_change_pct)`` from the rank-1 options of invoice requests."""
    return best_rows.select("invoice_id", "delay", F.col("composite").alias("confidence"),
                            F.col("change_pct").alias("fx_change_pct"))



def replay(invoices: DataFrame, scenarios: DataFrame, factors, rates: Rates = Rates()) -> DataFrame:
    """What each scenario would have saved or cost per month of due dates, at the exchange rates that held.

    ``invoices`` has ``currency``, ``amount``, ``due_date``, ``lag`` and ``opt_delay`` (days
    after the due date as paid and as recommended).  ``factors`` is called with
    ``(currency, date)`` rows and adds what one unit was worth in US dollars.  Savings and
    costs are over invoices whose delay and both values are known; empty sums are 0.
    """
    # Invoices that no scenario can tell apart are added up first; their number is bounded by days and delays.
    flows = checkpointed(invoices.groupBy("currency", "due_date", "lag", "opt_delay").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("double").alias("amount")))
    s = F.col("payment_strategy")
    delay = F.when(s == "current", F.col("lag")).when(s == "optimized", F.col("opt_delay")).otherwise(constant_delay(s, F.col("risk_tolerance"))).cast("int")
    # The scenario table is a short list of strategies.
    moved = flows.crossJoin(F.broadcast(known(scenarios))).select(
        F.col("name").alias("scenario"), F.col("fx_hedging_level").alias("hedge"), "currency", "due_date", "n", "amount", delay.alias("delay"),
        F.date_add("due_date", delay).alias("new_date"))
    days = moved.select("currency", F.explode(F.array("due_date", "new_date")).alias("date")).where("date is not null").distinct()
    worth = checkpointed(factors(days))
    valued = (moved.join(worth.select("currency", F.col("date").alias("due_date"), F.col("factor").alias("due_factor")), ["currency", "due_date"], "left")
              .join(worth.select("currency", F.col("date").alias("new_date"), F.col("factor").alias("new_factor")), ["currency", "new_date"], "left"))
    due, new = F.col("amount") * F.col("due_factor"), F.col("amount") * F.col("new_factor")
    both = due.isNotNull() & new.isNotNull()
    none = F.lit(0.0)
    return valued.groupBy("scenario", F.trunc("due_date", "month").alias("month")).agg(
        F.sum("n").alias("payments"), F.coalesce(F.sum(due), none).alias("total_usd"),
        F.coalesce(F.sum((1 - F.col("hedge")) * (due - new)), none).alias("fx_saving_usd"),
        F.coalesce(F.sum(F.when(both & (F.col("delay") > 0), due * rates.annual_capital_rate / 365 * F.col("delay"))), none).alias("capital_cost_usd"))
