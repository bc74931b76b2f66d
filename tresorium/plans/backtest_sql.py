"""Reference SQL of the backtests: every past ledger is rebuilt from the extract, every invoice replayed alone."""

from __future__ import annotations

from tresorium.plans.ledger_sql import CLEAN_FX, CURRENT_AP

_TIMING = """
{l}_rows AS (SELECT invoice_id, {party} AS party, upper(trim(currency)) AS currency, {planned} AS planned, actual_payment_date AS paid, recorded_at FROM {l}),
{l}_months AS (SELECT unnest(generate_series(date_trunc('month', min(recorded_at)), max(recorded_at), INTERVAL 1 MONTH)) AS s FROM {l}),
{l}_known AS (SELECT s, r.* FROM {l}_months JOIN {l}_rows r ON recorded_at < s
              QUALIFY row_number() OVER (PARTITION BY s, invoice_id ORDER BY recorded_at DESC) = 1),
{l}_now AS (SELECT invoice_id, paid AS settled FROM {l}_rows QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
{l}_party AS (SELECT s, party, currency, avg(paid - planned) AS m, stddev_samp(paid - planned) AS d FROM {l}_known GROUP BY ALL HAVING count(*) >= 10),
{l}_currency AS (SELECT s, currency, avg(paid - planned) AS m, stddev_samp(paid - planned) AS d FROM {l}_known GROUP BY ALL HAVING count(*) >= 10),
{l}_open AS (
  SELECT k.s, k.planned, settled, CASE WHEN p.s IS NULL THEN c.m ELSE p.m END AS m, CASE WHEN p.s IS NULL THEN c.d ELSE p.d END AS d
  FROM {l}_known k JOIN {l}_now USING (invoice_id) LEFT JOIN {l}_party p USING (s, party, currency)
  LEFT JOIN {l}_currency c ON c.s = k.s AND c.currency = k.currency WHERE k.paid IS NULL),
{l}_errors AS (
  SELECT s, m IS NOT NULL AND d IS NOT NULL AND settled IS NOT NULL AS ok, 86400 * (settled - planned) AS late,
         floor(m * 86400 + 0.5) AS e, floor((m - 1.28 * d) * 86400 + 0.5) AS l80, floor((m + 1.28 * d) * 86400 + 0.5) AS h80,
         floor((m - 1.96 * d) * 86400 + 0.5) AS l95, floor((m + 1.96 * d) * 86400 + 0.5) AS h95
  FROM {l}_open),
{l}_out AS (
  SELECT '{l}' AS ledger, CAST(s AS DATE) AS month_start, count(*) AS open_invoices, count(*) FILTER (ok) AS scored,
         avg((late - e) / 86400) FILTER (ok) AS mean_error, avg(abs(late - e) / 86400) FILTER (ok) AS mean_abs_error,
         avg(abs(late) / 86400) FILTER (ok) AS planned_abs_error,
         avg(CAST(late BETWEEN l80 AND h80 AS INTEGER)) FILTER (ok) AS within_80, avg(CAST(late BETWEEN l95 AND h95 AS INTEGER)) FILTER (ok) AS within_95
  FROM {l}_errors GROUP BY s)"""

TIMING_FORECAST_BACKTEST_SQL = f"""WITH {_TIMING.format(l='payables', party='vendor', planned='due_date')},
{_TIMING.format(l='receivables', party='customer', planned='expected_payment_date')}
SELECT * FROM payables_out UNION ALL SELECT * FROM receivables_out"""

#: Without the optimized strategy, whose delays come from fitted models.
STRATEGY_BACKTEST_SQL = f"""WITH {CURRENT_AP}, {CLEAN_FX},
preset(scenario, hedge, delay) AS (VALUES ('current_behavior', 0.5, NULL), ('conservative_delay', 0.8, 9), ('aggressive_delay', 0.2, 24), ('early_payment', 0.6, -8)),
moved AS (SELECT scenario, CAST(hedge AS DOUBLE) AS hedge, currency, CAST(amount AS DOUBLE) AS amount, due_date,
                 CASE WHEN scenario = 'current_behavior' THEN actual_payment_date - due_date ELSE delay END AS delay FROM current_ap, preset),
pairs AS (SELECT DISTINCT currency_pair FROM fx_quotes),
paired AS (SELECT m.*, due_date + CAST(delay AS INTEGER) AS new_date, coalesce(p.currency_pair, q.currency_pair) AS pair, p.currency_pair IS NOT NULL AS inverse
           FROM moved m LEFT JOIN pairs p ON p.currency_pair = 'USD/' || currency LEFT JOIN pairs q ON q.currency_pair = currency || '/USD'),
rates AS (SELECT currency_pair AS pair, date, rate FROM clean_fx WHERE rate IS NOT NULL),
at_due AS (SELECT p.*, r.rate AS due_rate FROM paired p ASOF LEFT JOIN rates r ON r.pair = p.pair AND r.date <= p.due_date),
at_new AS (SELECT p.*, r.rate AS new_rate FROM at_due p ASOF LEFT JOIN rates r ON r.pair = p.pair AND r.date <= p.new_date),
usd AS (SELECT *, CASE WHEN currency = 'USD' THEN amount WHEN inverse THEN amount / due_rate ELSE amount * due_rate END AS due_usd,
               CASE WHEN new_date IS NULL THEN NULL WHEN currency = 'USD' THEN amount WHEN inverse THEN amount / new_rate ELSE amount * new_rate END AS new_usd
        FROM at_new)
SELECT scenario, CAST(date_trunc('month', due_date) AS DATE) AS month, count(*) AS payments, coalesce(sum(due_usd), 0) AS total_usd,
       coalesce(sum((1 - hedge) * (due_usd - new_usd)), 0) AS fx_saving_usd,
       coalesce(sum(due_usd * 0.05 / 365 * delay) FILTER (delay > 0 AND new_usd IS NOT NULL), 0) AS capital_cost_usd
FROM usd GROUP BY ALL"""

_RESTATED = """
{l}_rows AS (SELECT invoice_id, issue_date, amount, upper(trim(currency)) AS currency, actual_payment_date AS paid, recorded_at FROM {l}),
{l}_ends AS (SELECT CAST(last_day(m) AS DATE) AS e FROM (
               SELECT unnest(generate_series(date_trunc('month', min(issue_date)), max(recorded_at), INTERVAL 1 MONTH)) AS m, CAST(max(recorded_at) AS DATE) AS d FROM {l})
             WHERE last_day(m) <= d),
{l}_then AS (SELECT e, r.* FROM {l}_ends JOIN {l}_rows r ON CAST(recorded_at AS DATE) <= e
             QUALIFY row_number() OVER (PARTITION BY e, invoice_id ORDER BY recorded_at DESC) = 1),
{l}_now AS (SELECT * FROM {l}_rows QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1),
{l}_parts AS (
  SELECT e, t.currency, t.amount AS reported, CASE WHEN n.paid <= e THEN t.amount ELSE 0 END AS late_payment, 0 AS late_invoice, 0 AS current
  FROM {l}_then t JOIN {l}_now n USING (invoice_id) WHERE t.issue_date <= e AND (t.paid IS NULL OR t.paid > e)
  UNION ALL
  SELECT x.e, n.currency, 0, 0, CASE WHEN t.invoice_id IS NULL THEN n.amount ELSE 0 END, n.amount
  FROM {l}_ends x JOIN {l}_now n ON n.issue_date <= x.e AND (n.paid IS NULL OR n.paid > x.e) LEFT JOIN {l}_then t ON t.e = x.e AND t.invoice_id = n.invoice_id),
{l}_out AS (
  SELECT '{l}' AS ledger, e AS month_end, currency, sum(reported) AS reported_amount, sum(late_invoice) AS late_invoices, sum(late_payment) AS late_payments,
         sum(current) - sum(reported) - sum(late_invoice) + sum(late_payment) AS corrections, sum(current) AS current_amount
  FROM {l}_parts GROUP BY ALL)"""

BALANCE_RESTATEMENTS_SQL = f"""WITH {_RESTATED.format(l='payables')}, {_RESTATED.format(l='receivables')}
SELECT * FROM payables_out UNION ALL SELECT * FROM receivables_out"""
