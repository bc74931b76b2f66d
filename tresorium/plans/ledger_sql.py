"""Reference SQL (DuckDB dialect) for the ledger and netting jobs.

Each constant states in SQL what the job of the same name returns, over the raw
extracts registered as views named ``payables``, ``receivables`` and
``fx_quotes``.  The tests run them on DuckDB and compare with the Spark jobs.
"""

CURRENT_AP = """
current_ap AS (
  SELECT invoice_id, vendor, issue_date, due_date, amount, upper(trim(currency)) AS currency,
         actual_payment_date, recorded_at,
         CAST(actual_payment_date - due_date AS INTEGER) AS payment_lag_days,
         coalesce(actual_payment_date < due_date, false) AS is_early_payment,
         coalesce(actual_payment_date > due_date, false) AS is_late_payment,
         CAST(due_date - issue_date AS INTEGER) AS days_to_due
  FROM payables
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1)"""

CURRENT_AR = """
current_ar AS (
  SELECT invoice_id, customer, issue_date, expected_payment_date, amount, upper(trim(currency)) AS currency,
         actual_payment_date, recorded_at,
         CAST(actual_payment_date - expected_payment_date AS INTEGER) AS collection_lag_days,
         coalesce(actual_payment_date < expected_payment_date, false) AS is_early_collection,
         coalesce(actual_payment_date > expected_payment_date, false) AS is_late_collection,
         CAST(expected_payment_date - issue_date AS INTEGER) AS days_to_expected
  FROM receivables
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY recorded_at DESC) = 1)"""

CLEAN_FX = """
fx_u AS (SELECT currency_pair, date, max(rate) AS quoted FROM fx_quotes GROUP BY 1, 2),
fx_f AS (
  SELECT currency_pair, date,
         last_value(quoted IGNORE NULLS) OVER (PARTITION BY currency_pair ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate
  FROM fx_u),
fx_r AS (
  SELECT *, rate / lag(rate) OVER (PARTITION BY currency_pair ORDER BY date) - 1 AS daily_return FROM fx_f),
clean_fx AS (
  SELECT currency_pair, date, rate,
         split_part(currency_pair, '/', 1) AS base_currency,
         CASE WHEN strpos(currency_pair, '/') > 0
              THEN substr(currency_pair, strpos(currency_pair, '/') + 1) END AS quote_currency,
         daily_return,
         CASE WHEN count(daily_return) OVER w = 30 THEN stddev_samp(daily_return) OVER w END AS volatility_30d
  FROM fx_r
  WINDOW w AS (PARTITION BY currency_pair ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))"""


def _flows(days: int) -> str:
    return f"""
flows AS (
  SELECT 'outflow' AS flow_type, invoice_id, vendor AS counterparty, amount, currency, due_date AS expected_date
  FROM current_ap WHERE due_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-01' + INTERVAL {days} DAY
  UNION ALL
  SELECT 'inflow', invoice_id, customer, amount, currency, expected_payment_date
  FROM current_ar WHERE expected_payment_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-01' + INTERVAL {days} DAY)"""


FLOWS_30 = _flows(30)

LOAD_PAYABLES_SQL = f"WITH {CURRENT_AP} SELECT * FROM current_ap"
LOAD_RECEIVABLES_SQL = f"WITH {CURRENT_AR} SELECT * FROM current_ar"
LOAD_FX_RATES_SQL = f"WITH {CLEAN_FX} SELECT * FROM clean_fx"
CURRENCY_PAIRS_SQL = "SELECT DISTINCT currency_pair FROM fx_quotes"

UPCOMING_PAYMENTS_SQL = f"""WITH {CURRENT_AP}
SELECT * FROM current_ap WHERE due_date <= DATE '2024-07-31'"""

EXPECTED_RECEIPTS_SQL = f"""WITH {CURRENT_AR}
SELECT * FROM current_ar WHERE expected_payment_date <= DATE '2024-07-31'"""

PAYABLES_IN_PERIOD_SQL = f"""WITH {CURRENT_AP}
SELECT * FROM current_ap WHERE due_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'"""

CASH_FLOWS_SQL = f"WITH {CURRENT_AP}, {CURRENT_AR}, {FLOWS_30} SELECT * FROM flows"


def _summary(ledger: str, lag: str, early: str, late: str) -> str:
    return f"""
SELECT currency, count(*) AS invoice_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       avg({lag}) AS mean_lag_days,
       count(*) FILTER (WHERE {early}) / count(*) AS early_rate,
       count(*) FILTER (WHERE {late}) / count(*) AS late_rate
FROM {ledger} GROUP BY ROLLUP (currency)"""


PAYABLES_SUMMARY_SQL = f"WITH {CURRENT_AP} " + _summary("current_ap", "payment_lag_days", "is_early_payment",
                                                         "is_late_payment")
RECEIVABLES_SUMMARY_SQL = f"WITH {CURRENT_AR} " + _summary("current_ar", "collection_lag_days",
                                                            "is_early_collection", "is_late_collection")

CURRENCY_MIX_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR}
SELECT 'payables' AS ledger, currency, count(*) AS invoice_count FROM current_ap GROUP BY currency
UNION ALL
SELECT 'receivables', currency, count(*) FROM current_ar GROUP BY currency"""

TOP_COUNTERPARTIES_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR},
t AS (
  SELECT 'payables' AS ledger, vendor AS counterparty, sum(amount) AS total_amount FROM current_ap GROUP BY vendor
  UNION ALL
  SELECT 'receivables', customer, sum(amount) FROM current_ar GROUP BY customer)
SELECT ledger, CAST(rk AS INTEGER) AS rank, counterparty, CAST(total_amount AS DECIMAL(28,2)) AS total_amount
FROM (SELECT *, row_number() OVER (PARTITION BY ledger ORDER BY total_amount DESC, counterparty) AS rk FROM t)
WHERE rk <= 5"""

WEEKLY_CASH_TIMELINE_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR},
u AS (
  SELECT date_trunc('week', due_date)::DATE AS week_start, 'Payment' AS type, amount
  FROM current_ap WHERE due_date <= DATE '2024-07-31'
  UNION ALL
  SELECT date_trunc('week', expected_payment_date)::DATE, 'Receipt', amount
  FROM current_ar WHERE expected_payment_date <= DATE '2024-07-31')
SELECT week_start, type, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS invoice_count
FROM u GROUP BY 1, 2"""

BY_CURRENCY = """
by_ccy AS (
  SELECT CAST((expected_date - DATE '2024-07-01') // 7 AS INTEGER) AS bucket, currency,
         CAST(coalesce(sum(amount) FILTER (WHERE flow_type = 'outflow'), 0) AS DECIMAL(28,2)) AS outflow,
         CAST(coalesce(sum(amount) FILTER (WHERE flow_type = 'inflow'), 0) AS DECIMAL(28,2)) AS inflow
  FROM flows GROUP BY 1, 2),
netting AS (
  SELECT bucket,
         CAST(DATE '2024-07-01' + INTERVAL (7 * bucket) DAY AS DATE) AS bucket_start,
         CAST(least(DATE '2024-07-01' + INTERVAL (7 * bucket + 6) DAY, DATE '2024-07-31') AS DATE) AS bucket_end,
         currency, outflow, inflow, inflow - outflow AS net, least(inflow, outflow) AS "offset",
         abs(inflow - outflow) AS residual
  FROM by_ccy)"""

NETTING_BY_CURRENCY_SQL = f"WITH {CURRENT_AP}, {CURRENT_AR}, {FLOWS_30}, {BY_CURRENCY} SELECT * FROM netting"

BY_BUCKET = """
spine AS (SELECT CAST(b AS INTEGER) AS bucket FROM range(0, 5) t(b)),
bb AS (
  SELECT s.bucket,
         strftime(DATE '2024-07-01' + INTERVAL (7 * s.bucket) DAY, '%Y-%m-%d') || ' to ' ||
         strftime(least(DATE '2024-07-01' + INTERVAL (7 * s.bucket + 6) DAY, DATE '2024-07-31'), '%Y-%m-%d') AS label,
         CAST(coalesce(sum(n.inflow + n.outflow), 0) AS DECIMAL(28,2)) AS gross,
         CAST(coalesce(sum(n."offset"), 0) AS DECIMAL(28,2)) AS "offset",
         CAST(coalesce(sum(n.residual), 0) AS DECIMAL(29,2)) AS residual
  FROM spine s LEFT JOIN netting n USING (bucket) GROUP BY s.bucket),
by_bucket AS (
  SELECT *, CASE WHEN gross = 0 THEN 0.0 ELSE CAST("offset" AS DOUBLE) / CAST(gross AS DOUBLE) END AS efficiency
  FROM bb)"""

NETTING_BY_BUCKET_SQL = (f"WITH {CURRENT_AP}, {CURRENT_AR}, {FLOWS_30}, {BY_CURRENCY}, {BY_BUCKET} "
                         "SELECT * FROM by_bucket")

NETTING_SUMMARY_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR}, {FLOWS_30}, {BY_CURRENCY}, {BY_BUCKET},
s AS (
  SELECT CAST(sum("offset") AS DECIMAL(28,2)) AS total_offset, CAST(sum(residual) AS DECIMAL(29,2)) AS total_residual,
         CAST(sum(gross) AS DECIMAL(28,2)) AS total_gross,
         coalesce(list(label ORDER BY bucket) FILTER (WHERE efficiency > 0.6), []) AS best,
         CAST(count(*) AS INTEGER) AS bucket_count
  FROM by_bucket),
e AS (SELECT *, CASE WHEN total_gross = 0 THEN 0.0
                     ELSE CAST(total_offset AS DOUBLE) / CAST(total_gross AS DOUBLE) END AS efficiency FROM s)
SELECT total_offset, total_residual, total_gross, efficiency, 2 * efficiency AS coverage,
       CASE WHEN efficiency > 0.7 THEN 'excellent' WHEN efficiency > 0.4 THEN 'moderate' ELSE 'limited' END AS rating,
       best[1:3] AS best_buckets, bucket_count
FROM e"""

NETTING_LATEST_BUCKET_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR}, {FLOWS_30}, {BY_CURRENCY}
SELECT currency, outflow, inflow, "offset",
       CASE WHEN inflow + outflow = 0 THEN NULL
            ELSE 100.0 * CAST("offset" AS DOUBLE) / CAST(inflow + outflow AS DOUBLE) END AS netted_pct
FROM netting WHERE bucket = 4"""

SAME_DAY = """
daily AS (
  SELECT expected_date AS date, currency,
         CAST(coalesce(sum(amount) FILTER (WHERE flow_type = 'inflow'), 0) AS DECIMAL(28,2)) AS inflow,
         CAST(coalesce(sum(amount) FILTER (WHERE flow_type = 'outflow'), 0) AS DECIMAL(28,2)) AS outflow
  FROM flows GROUP BY 1, 2),
groups AS (SELECT *, least(inflow, outflow) AS "offset" FROM daily WHERE inflow > 0 AND outflow > 0)"""

SAME_DAY_OFFSETS_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR}, {FLOWS_30}, {SAME_DAY}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY "offset" DESC, date, currency) AS INTEGER) AS rank,
         date, currency, inflow, outflow, "offset" FROM groups)
WHERE rank <= 10"""

SAME_DAY_OFFSET_SUMMARY_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR}, {FLOWS_30}, {SAME_DAY},
c AS (SELECT currency, count(*) AS n FROM groups GROUP BY currency),
t AS (SELECT coalesce(list(currency ORDER BY n DESC, currency), []) AS l FROM c)
SELECT count(*) AS group_count, CAST(coalesce(sum("offset"), 0) AS DECIMAL(28,2)) AS total_offset,
       count(*) FILTER (WHERE "offset" > 10000) AS large_count,
       (SELECT l[1:3] FROM t) AS top_currencies
FROM groups"""

_DELAY = f"""
{_flows(44)[1:].replace("flows AS", "wide AS", 1)},
d AS (
  SELECT expected_date AS date, currency,
         coalesce(sum(amount) FILTER (WHERE flow_type = 'outflow'), 0) AS o,
         coalesce(sum(amount) FILTER (WHERE flow_type = 'inflow'), 0) AS i
  FROM wide GROUP BY 1, 2),
p AS (SELECT invoice_id, currency, expected_date AS date, amount FROM wide
      WHERE flow_type = 'outflow' AND expected_date <= DATE '2024-07-31'),
k AS (SELECT * FROM (VALUES (3), (7), (14)) t(k)),
s AS (
  SELECT p.*, k.k,
         least(coalesce(d0.o, 0) - p.amount, coalesce(d0.i, 0)) - least(coalesce(d0.o, 0), coalesce(d0.i, 0)) AS imp,
         least(coalesce(d1.o, 0) + p.amount, coalesce(d1.i, 0)) - least(coalesce(d1.o, 0), coalesce(d1.i, 0)) AS gain
  FROM p CROSS JOIN k
  LEFT JOIN d d0 ON d0.date = p.date AND d0.currency = p.currency
  LEFT JOIN d d1 ON d1.date = p.date + INTERVAL (k.k) DAY AND d1.currency = p.currency),
r AS (
  SELECT invoice_id, currency, date, amount,
         arg_max(k, imp * 100 - k / 100.0) AS bk, max(imp) AS improvement,
         arg_max(k, (imp + gain) * 100 - k / 100.0) AS nk, max(imp + gain) AS net_improvement
  FROM s GROUP BY 1, 2, 3, 4),
effect AS (
  SELECT invoice_id, currency, date, amount,
         CAST(CASE WHEN improvement > 0 THEN bk ELSE 0 END AS INTEGER) AS best_delay,
         CAST(improvement AS DECIMAL(28,2)) AS improvement,
         0.005 * CAST(improvement AS DOUBLE) AS benefit,
         CAST(CASE WHEN net_improvement > 0 THEN nk ELSE 0 END AS INTEGER) AS net_best_delay,
         CAST(net_improvement AS DECIMAL(28,2)) AS net_improvement
  FROM r)"""

DELAY_NETTING_EFFECT_SQL = f"WITH {CURRENT_AP}, {CURRENT_AR}, {_DELAY} SELECT * FROM effect"

DELAY_NETTING_SUMMARY_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR}, {_DELAY}
SELECT currency, count(*) AS payments, sum(benefit) AS total_benefit,
       count(*) FILTER (WHERE best_delay > 0) AS worth_delaying,
       coalesce(sum(benefit) FILTER (WHERE best_delay > 0), 0.0) AS worth_delaying_benefit,
       count(*) FILTER (WHERE net_best_delay > 0) AS net_worth_delaying,
       CAST(coalesce(sum(net_improvement) FILTER (WHERE net_best_delay > 0), 0) AS DECIMAL(28,2))
         AS net_total_improvement
FROM effect GROUP BY currency"""
