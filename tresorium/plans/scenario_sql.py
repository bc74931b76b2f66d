"""Reference SQL (DuckDB dialect) for the what-if jobs with the stand-in FX curve.

This SQL pairs every scenario with every invoice directly; it states the
result and is not a plan for large ledgers.
"""

from tresorium.plans.behavior_sql import AP_PROFILES
from tresorium.plans.fx_sql import CALENDAR
from tresorium.plans.ledger_sql import CURRENT_AP, CURRENT_AR
from tresorium.plans.recommend_sql import scored

_HORIZON = "due_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-29'"

INVOICE_REQUESTS = f"""
req AS (SELECT invoice_id AS request_id, invoice_id, vendor, amount, currency AS c, due_date, true AS is_default,
               CAST(NULL AS DATE[]) AS po FROM current_ap WHERE {_HORIZON})"""

_SCHEDULE = f"""{CURRENT_AP}, {CURRENT_AR}, {AP_PROFILES}, {CALENDAR}, {scored(INVOICE_REQUESTS)},
optimized AS (SELECT invoice_id, delay, composite AS confidence, change_pct AS fx_change_pct FROM scored WHERE rk = 1),
inv AS (
  SELECT a.invoice_id, a.currency, a.amount, a.due_date, a.payment_lag_days AS lag,
         coalesce(o.delay, a.payment_lag_days) AS opt_delay, coalesce(o.confidence, 0.5) AS opt_conf,
         coalesce(o.fx_change_pct, 0.0) AS opt_fx
  FROM current_ap a LEFT JOIN optimized o USING (invoice_id) WHERE a.{_HORIZON}),
scn AS (SELECT name AS scenario, payment_strategy AS ps, fx_hedging_level AS hedge, risk_tolerance AS t
       FROM scenarios WHERE payment_strategy IN ('current', 'optimized', 'delay_all', 'pay_early', 'custom')),
sched AS (
  SELECT scn.*, inv.*,
         CAST(CASE ps WHEN 'current' THEN lag WHEN 'optimized' THEN opt_delay
                      WHEN 'delay_all' THEN trunc(30.0 * t) WHEN 'pay_early' THEN -trunc(10.0 * (1.0 - t))
                      ELSE 0 END AS INTEGER) AS delay,
         CASE WHEN ps = 'optimized' AND currency <> 'USD' THEN 1 + opt_fx / 100.0 ELSE 1.0 END AS m
  FROM scn LEFT JOIN inv ON true),
ar_week AS (SELECT date_trunc('week', expected_payment_date)::DATE AS week, currency, sum(amount) AS i
            FROM current_ar GROUP BY 1, 2),
wk AS (SELECT scenario, date_trunc('week', due_date + delay)::DATE AS week, currency, sum(amount) AS o
       FROM sched WHERE delay IS NOT NULL AND invoice_id IS NOT NULL GROUP BY 1, 2, 3),
netm AS (SELECT scenario, CASE WHEN sum(o) > 0 THEN 100.0 * CAST(sum(least(o, coalesce(i, 0))) AS DOUBLE)
                                 / CAST(sum(o) AS DOUBLE) ELSE 0.0 END AS measured_netting_pct
         FROM wk LEFT JOIN ar_week USING (week, currency) GROUP BY scenario),
wtot AS (SELECT scenario, week, sum(o) AS w FROM wk GROUP BY 1, 2),
cash AS (SELECT scenario, max(w) AS peak, count(*) AS weeks,
                CASE WHEN count(*) = 1 THEN NULL WHEN avg(w) > 0 THEN stddev_samp(w) / avg(w) ELSE 0.0 END AS vol
         FROM wtot GROUP BY scenario),
met AS (
  SELECT scenario, any_value(ps) AS ps, any_value(hedge) AS hedge, count(invoice_id) AS payments,
         sum(amount) AS s, sum(CAST(amount AS DOUBLE) * (m * (1 - hedge) - 1)) AS fx_num,
         sum(CAST(amount AS DOUBLE) * (m - 1) * (1 - hedge)) AS unhedged_num, avg(delay) AS mean_delay,
         coalesce(sum(CASE WHEN delay > 0 THEN CAST(amount AS DOUBLE) * 0.05 / 365 * delay END), 0.0) AS cap,
         count(DISTINCT currency) AS currencies, avg(opt_conf) AS conf
  FROM sched GROUP BY scenario),
metrics AS (
  SELECT met.scenario, payments, CAST(coalesce(s, 0) AS DECIMAL(28,2)) AS total_amount, mean_delay,
         CASE WHEN payments > 0 AND s > 0 THEN 100.0 * fx_num / CAST(s AS DOUBLE) ELSE 0.0 END AS fx_savings_pct,
         CASE WHEN payments > 0 AND s > 0 THEN 100.0 * unhedged_num / CAST(s AS DOUBLE) ELSE 0.0 END
           AS unhedged_fx_change_pct,
         cap AS working_capital_cost,
         CASE WHEN s > 0 THEN 30.0 ELSE 0.0 END AS netting_efficiency,
         coalesce(netm.measured_netting_pct, 0.0) AS measured_netting_pct,
         currencies,
         CASE WHEN payments > 0 THEN 100.0 * (1 - hedge) * (least(coalesce(mean_delay, 0) / 30.0, 1.0)
                                                             + currencies / 5.0) / 2 ELSE 0.0 END AS risk_exposure,
         CASE WHEN payments > 0 THEN ((CASE WHEN ps = 'optimized' THEN conf ELSE 0.7 END)
              + CASE ps WHEN 'optimized' THEN 1.0 WHEN 'current' THEN 0.8 WHEN 'delay_all' THEN 0.6
                        WHEN 'pay_early' THEN 0.6 ELSE 0.5 END) / 2 ELSE 0.0 END AS confidence_score,
         CAST(cash.peak AS DECIMAL(28,2)) AS peak_weekly_outflow,
         CASE WHEN cash.weeks IS NULL THEN 0.0 ELSE cash.vol END AS cash_flow_volatility,
         CAST(coalesce(cash.weeks, 0) AS INTEGER) AS weeks_covered
  FROM met LEFT JOIN netm USING (scenario) LEFT JOIN cash USING (scenario)),
cmp AS (
  SELECT s.name AS scenario,
         CASE WHEN s.payment_strategy NOT IN ('current', 'optimized', 'delay_all', 'pay_early', 'custom')
              THEN 'unknown_strategy' WHEN coalesce(m.payments, 0) = 0 THEN 'no_payments' END AS error,
         m.*
  FROM scenarios s LEFT JOIN metrics m ON m.scenario = s.name),
comparison AS (
  SELECT scenario,
         CASE WHEN error IS NULL THEN payments ELSE 0 END AS payments,
         CASE WHEN error IS NULL THEN total_amount ELSE CAST(0 AS DECIMAL(28,2)) END AS total_amount,
         CASE WHEN error IS NULL THEN mean_delay ELSE 0.0 END AS avg_delay,
         CASE WHEN error IS NULL THEN fx_savings_pct ELSE 0.0 END AS fx_savings_pct,
         CASE WHEN error IS NULL THEN working_capital_cost ELSE 0.0 END AS working_capital_cost,
         CASE WHEN error IS NULL THEN netting_efficiency ELSE 0.0 END AS netting_efficiency,
         CASE WHEN error IS NULL THEN risk_exposure ELSE 0.0 END AS risk_exposure,
         CASE WHEN error IS NULL THEN confidence_score ELSE 0.0 END AS confidence_score,
         CASE WHEN error IS NULL THEN coalesce(cash_flow_volatility, 0.0) ELSE 0.0 END AS cash_flow_volatility,
         error
  FROM cmp)"""

OPTIMIZED_SCHEDULE_SQL = f"WITH {_SCHEDULE} SELECT * FROM optimized"

SCENARIO_SCHEDULE_SQL = f"""WITH {_SCHEDULE}
SELECT scenario, invoice_id, currency, amount, due_date, delay, CAST(due_date + delay AS DATE) AS new_payment_date
FROM sched WHERE invoice_id IS NOT NULL"""

SCENARIO_FX_EFFECT_SQL = f"WITH {_SCHEDULE} SELECT scenario, fx_savings_pct, unhedged_fx_change_pct FROM metrics"

SCENARIO_CAPITAL_COST_SQL = f"WITH {_SCHEDULE} SELECT scenario, working_capital_cost FROM metrics"

SCENARIO_NETTING_SQL = f"WITH {_SCHEDULE} SELECT scenario, netting_efficiency, measured_netting_pct FROM metrics"

SCENARIO_RISK_SQL = f"""WITH {_SCHEDULE}
SELECT scenario, CASE WHEN payments > 0 THEN coalesce(mean_delay, 0.0) ELSE 0.0 END AS mean_delay,
       CASE WHEN payments > 0 THEN currencies ELSE 0 END AS currencies, risk_exposure FROM metrics"""

SCENARIO_CONFIDENCE_SQL = f"WITH {_SCHEDULE} SELECT scenario, confidence_score FROM metrics"

SCENARIO_CASH_FLOW_SQL = f"""WITH {_SCHEDULE}
SELECT scenario, total_amount AS total_outflow, peak_weekly_outflow, cash_flow_volatility, weeks_covered
FROM metrics"""

SCENARIO_ADVICE_SQL = f"""WITH {_SCHEDULE},
a AS (
  SELECT scenario, error,
         list_filter([CASE WHEN fx_savings_pct > 0.5 THEN 'fx_savings' WHEN fx_savings_pct < -0.5 THEN 'fx_losses' END,
                      CASE WHEN working_capital_cost > 1000 THEN 'capital_cost' END,
                      CASE WHEN risk_exposure > 70 THEN 'high_risk' WHEN risk_exposure < 30 THEN 'low_risk' END,
                      CASE WHEN netting_efficiency > 40 THEN 'good_netting' END,
                      CASE WHEN confidence_score < 0.6 THEN 'low_confidence' END], lambda x: x IS NOT NULL) AS l
  FROM comparison)
SELECT scenario, CASE WHEN error IS NOT NULL THEN ['no_payments'] WHEN len(l) = 0 THEN ['completed'] ELSE l END
                 AS advice FROM a"""

BEST_SCENARIOS_SQL = f"""WITH {_SCHEDULE}
SELECT (SELECT scenario FROM comparison ORDER BY fx_savings_pct DESC, scenario LIMIT 1) AS best_fx,
       (SELECT scenario FROM comparison ORDER BY risk_exposure, scenario LIMIT 1) AS lowest_risk,
       (SELECT scenario FROM comparison ORDER BY confidence_score DESC, scenario LIMIT 1) AS most_confident,
       (SELECT scenario FROM comparison ORDER BY working_capital_cost, scenario LIMIT 1) AS cheapest"""
