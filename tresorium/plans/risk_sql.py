"""Reference SQL (DuckDB dialect) for the risk reports."""

from tresorium.plans.ledger_sql import CLEAN_FX, CURRENT_AP, CURRENT_AR

_ITEMS = f"""{CURRENT_AP}, {CURRENT_AR},
items AS (
  SELECT 'payables' AS ledger, -1 AS sign, invoice_id, vendor AS party, currency, issue_date, due_date, actual_payment_date, amount, recorded_at
  FROM current_ap
  UNION ALL
  SELECT 'receivables', 1, invoice_id, customer, currency, issue_date, expected_payment_date, actual_payment_date, amount, recorded_at
  FROM current_ar)"""

#: US dollars for one unit of each currency on each day; a missing row or null where no rate is known.
_DOLLARS = f"""{CLEAN_FX},
pairs AS (SELECT DISTINCT currency_pair FROM fx_quotes),
priced AS (SELECT c.currency, coalesce(p1.currency_pair, p2.currency_pair) AS fx_pair, p1.currency_pair IS NOT NULL AS inverse
      FROM (SELECT DISTINCT currency FROM items WHERE currency <> 'USD') c
      LEFT JOIN pairs p1 ON p1.currency_pair = 'USD/' || c.currency
      LEFT JOIN pairs p2 ON p2.currency_pair = c.currency || '/USD'),
all_days AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2027-01-01', INTERVAL 1 DAY)) AS DATE) AS day),
known AS (SELECT currency_pair, date AS rate_date, rate FROM clean_fx WHERE rate IS NOT NULL),
dollars AS (SELECT d.currency, d.day, CASE WHEN d.inverse THEN 1 / q.rate ELSE q.rate END AS usd
      FROM (SELECT * FROM priced, all_days) d ASOF LEFT JOIN known q ON q.currency_pair = d.fx_pair AND q.rate_date <= d.day)"""

FX_GAINS_LOSSES_SQL = f"""WITH {_ITEMS}, {_DOLLARS},
spans AS (SELECT ledger, min(issue_date) AS a, CAST(max(recorded_at) AS DATE) AS b FROM items GROUP BY 1),
month_ends AS (SELECT ledger, day AS month_end FROM spans, all_days WHERE day BETWEEN a AND b AND day = last_day(day)),
held AS (
  SELECT ledger, month_end, currency, sign * amount AS amount, coalesce(actual_payment_date <= month_end, false) AS paid,
         greatest(issue_date, CAST(date_trunc('month', month_end) AS DATE) - 1) AS a, least(coalesce(actual_payment_date, month_end), month_end) AS b
  FROM month_ends JOIN items USING (ledger)
  WHERE currency <> 'USD' AND issue_date <= month_end AND coalesce(actual_payment_date >= issue_date, true)
    AND coalesce(actual_payment_date >= date_trunc('month', month_end), true)),
gains AS (
  SELECT h.*, CAST(amount AS DOUBLE) * e.usd - CAST(amount AS DOUBLE) * s.usd AS gain
  FROM held h LEFT JOIN dollars s ON s.currency = h.currency AND s.day = h.a
  LEFT JOIN dollars e ON e.currency = h.currency AND e.day = h.b)
SELECT ledger, month_end, currency, count(*) AS invoices, count(*) FILTER (WHERE gain IS NULL) AS unvalued,
       coalesce(sum(gain) FILTER (WHERE paid), 0) AS realised_usd, coalesce(sum(gain) FILTER (WHERE NOT paid), 0) AS unrealised_usd
FROM gains GROUP BY 1, 2, 3"""

CURRENCY_VALUE_AT_RISK_SQL = f"""WITH {_ITEMS}, {_DOLLARS},
month_ends AS (SELECT day AS month_end FROM all_days, (SELECT min(issue_date) AS a, CAST(max(recorded_at) AS DATE) AS b FROM items)
               WHERE day BETWEEN a AND b AND day = last_day(day)),
net AS (
  SELECT month_end, currency, CAST(sum(sign * amount) AS DOUBLE) AS net
  FROM month_ends JOIN items ON issue_date <= month_end AND (actual_payment_date IS NULL OR actual_payment_date > month_end)
  WHERE currency <> 'USD' GROUP BY 1, 2),
valued AS (
  SELECT n.month_end, n.currency, b.usd IS NOT NULL AS used, n.net * e.usd AS v,
         (SELECT max(rate_date) FROM known WHERE currency_pair = fx_pair) >= n.month_end + 7 AS quoted_after
  FROM net n LEFT JOIN priced USING (currency) LEFT JOIN dollars e ON e.currency = n.currency AND e.day = n.month_end
  LEFT JOIN dollars b ON b.currency = n.currency AND b.day = n.month_end - 371),
losses AS (
  SELECT month_end, a.day, -sum(v * (b.usd / a.usd - 1)) AS loss
  FROM valued JOIN dollars a ON a.currency = valued.currency AND a.day BETWEEN month_end - 371 AND month_end
  JOIN dollars b ON b.currency = a.currency AND b.day = a.day + 7
  WHERE used GROUP BY 1, 2),
at_risk AS (SELECT month_end, greatest(0, (list_reverse(list_sort(list(loss))))[19]) AS var FROM losses WHERE day <= month_end - 7 GROUP BY 1),
sums AS (SELECT month_end, sum(abs(v)) FILTER (WHERE used) AS gross, bool_and(quoted_after) FILTER (WHERE used) AS complete,
                list_sort(list(currency) FILTER (WHERE NOT used)) AS left_out FROM valued GROUP BY 1),
report AS (
  SELECT m.month_end, coalesce(gross, 0) AS gross_exposure_usd, coalesce(var, 0) AS value_at_risk_usd,
         CASE WHEN coalesce(complete, true) THEN coalesce(l.loss, 0) END AS actual_loss_usd, coalesce(left_out, []) AS left_out
  FROM month_ends m LEFT JOIN sums s ON s.month_end = m.month_end LEFT JOIN at_risk r ON r.month_end = m.month_end
  LEFT JOIN losses l ON l.month_end = m.month_end AND l.day = m.month_end)
SELECT month_end, gross_exposure_usd, value_at_risk_usd, actual_loss_usd, actual_loss_usd > value_at_risk_usd AS exceeded, left_out FROM report"""

CASH_FLOW_AT_RISK_SQL = f"""WITH {_ITEMS},
open_items AS (SELECT * FROM items WHERE issue_date <= DATE '2024-07-01' AND (actual_payment_date IS NULL OR actual_payment_date > DATE '2024-07-01')),
lags AS (SELECT ledger, party, currency, CAST(actual_payment_date - due_date AS INTEGER) AS lag FROM items WHERE actual_payment_date <= DATE '2024-07-01'),
own AS (SELECT ledger, party, currency FROM lags GROUP BY ALL HAVING count(*) >= 10),
shared AS (SELECT ledger, currency FROM lags GROUP BY ALL HAVING count(*) >= 10),
kept AS (
  SELECT o.ledger, o.invoice_id, o.due_date + l.lag AS settled FROM open_items o JOIN own USING (ledger, party, currency)
  JOIN lags l USING (ledger, party, currency) WHERE o.due_date + l.lag > DATE '2024-07-01'
  UNION ALL
  SELECT o.ledger, o.invoice_id, o.due_date + l.lag FROM open_items o ANTI JOIN own USING (ledger, party, currency)
  JOIN shared USING (ledger, currency) JOIN lags l USING (ledger, currency) WHERE o.due_date + l.lag > DATE '2024-07-01'),
totals AS (SELECT ledger, invoice_id, count(*) AS total FROM kept GROUP BY ALL),
by_day AS (SELECT ledger, invoice_id, settled, count(*) AS n FROM kept WHERE settled <= DATE '2024-07-01' + 90 GROUP BY ALL),
days AS (SELECT DATE '2024-07-01' + CAST(unnest(generate_series(1, 90)) AS INTEGER) AS day),
chances AS (
  SELECT o.currency, day, any_value(o.sign * CAST(o.amount AS DOUBLE)) AS amount, any_value(total) AS total, coalesce(sum(b.n) / any_value(total), 0) AS p
  FROM open_items o CROSS JOIN days LEFT JOIN totals t USING (ledger, invoice_id)
  LEFT JOIN by_day b ON b.ledger = o.ledger AND b.invoice_id = o.invoice_id AND b.settled <= day
  GROUP BY o.ledger, o.invoice_id, o.currency, day),
report AS (
  SELECT currency, day, sum(amount * p) AS expected_net, sqrt(sum(amount * amount * p * (1 - p))) AS std_net, count(*) FILTER (WHERE total IS NULL) AS unplaced
  FROM chances GROUP BY 1, 2)
SELECT currency, day, expected_net, std_net, expected_net - 1.96 * std_net AS lower_95, unplaced FROM report"""
