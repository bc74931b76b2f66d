"""Reference SQL (DuckDB dialect) for the behaviour jobs, over the raw extracts."""

from tresorium.plans.ledger_sql import CURRENT_AP, CURRENT_AR


def _profiles(ledger: str, party: str, lag: str, all_party: str, scale: int, name: str) -> str:
    return f"""
{name}_g AS (
  SELECT CASE WHEN grouping({party}) = 1 THEN '{all_party}' ELSE {party} END AS party,
         CASE WHEN grouping(currency) = 1 THEN 'all_currencies' ELSE currency END AS currency,
         grouping({party}) * 2 + grouping(currency) AS gid,
         count(*) AS total_payments, avg({lag}) AS a, stddev_samp({lag}) AS s,
         count(*) FILTER (WHERE {lag} < 0) AS e, count(*) FILTER (WHERE {lag} > 0) AS l,
         count(*) FILTER (WHERE {lag} = 0) AS o
  FROM {ledger} GROUP BY CUBE ({party}, currency)),
{name} AS (
  SELECT party, currency, gid, total_payments,
         CASE WHEN total_payments >= 10 THEN a END AS avg_lag_days,
         CASE WHEN total_payments >= 10 THEN s END AS std_lag_days,
         CASE WHEN total_payments >= 10 THEN e / total_payments END AS early_rate,
         CASE WHEN total_payments >= 10 THEN l / total_payments END AS late_rate,
         CASE WHEN total_payments >= 10 THEN o / total_payments END AS on_time_rate,
         CASE WHEN total_payments >= 10 THEN s / greatest(abs(a), 1) END AS consistency,
         CASE WHEN total_payments >= 10 THEN coalesce(greatest(0, 1 - s / {scale}), 0) END AS predictability,
         CASE WHEN total_payments < 10 THEN 'insufficient_data' END AS error
  FROM {name}_g)"""


AP_PROFILES = _profiles("current_ap", "vendor", "payment_lag_days", "all_vendors", 30, "ap_prof")
AR_PROFILES = _profiles("current_ar", "customer", "collection_lag_days", "all_customers", 45, "ar_prof")

_PROFILE_COLS = """total_payments, avg_lag_days, std_lag_days, early_rate, late_rate, on_time_rate,
       consistency, predictability, error"""

PAYMENT_PROFILES_SQL = f"""WITH {CURRENT_AP}, {AP_PROFILES}
SELECT party AS vendor, currency, {_PROFILE_COLS} FROM ap_prof"""

COLLECTION_PROFILES_SQL = f"""WITH {CURRENT_AR}, {AR_PROFILES}
SELECT party AS customer, currency, {_PROFILE_COLS} FROM ar_prof"""


def _expanded(ledger: str, party: str, lag: str, all_party: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT k.gid, k.party, k.currency, {lag} AS lag, actual_payment_date AS apd
  FROM {ledger},
  LATERAL (VALUES (0, {party}, currency), (1, {party}, 'all_currencies'),
                  (2, '{all_party}', currency), (3, '{all_party}', 'all_currencies')) k(gid, party, currency)
  WHERE actual_payment_date IS NOT NULL)"""


_EXPANDED = (_expanded("current_ap", "vendor", "payment_lag_days", "all_vendors", "ap_x") + ","
             + _expanded("current_ar", "customer", "collection_lag_days", "all_customers", "ar_x"))

_BOTH = f"{CURRENT_AP}, {CURRENT_AR}, {AP_PROFILES}, {AR_PROFILES}, {_EXPANDED}"

MONTHLY_LAG_PATTERNS_SQL = f"""WITH {_BOTH},
m AS (
  SELECT 'payables' AS ledger, x.party, x.currency, x.gid, month(apd) AS month, lag FROM ap_x x
  UNION ALL
  SELECT 'receivables', x.party, x.currency, x.gid, month(apd), lag FROM ar_x x),
ok AS (
  SELECT 'payables' AS ledger, party, currency, gid FROM ap_prof WHERE error IS NULL
  UNION ALL
  SELECT 'receivables', party, currency, gid FROM ar_prof WHERE error IS NULL)
SELECT m.ledger, m.party, m.currency, CAST(m.month AS INTEGER) AS month, avg(lag) AS mean_lag,
       stddev_samp(lag) AS std_lag, count(lag) AS payments
FROM m JOIN ok USING (ledger, party, currency, gid)
GROUP BY m.ledger, m.party, m.currency, m.gid, m.month"""

_TREND = f"""
x AS (
  SELECT 'payables' AS ledger, * FROM ap_x UNION ALL SELECT 'receivables', * FROM ar_x),
c AS (
  SELECT ledger, gid, party, currency, CAST(max(apd) - INTERVAL 3 MONTH AS DATE) AS cutoff, avg(lag) AS overall
  FROM x GROUP BY ALL),
t AS (
  SELECT c.ledger, c.gid, c.party, c.currency, c.cutoff,
         coalesce(avg(lag) FILTER (WHERE apd >= c.cutoff), any_value(c.overall)) AS recent_avg_lag,
         coalesce(avg(lag) FILTER (WHERE apd < c.cutoff), any_value(c.overall)) AS older_avg_lag
  FROM c JOIN x USING (ledger, gid, party, currency) GROUP BY ALL),
ok AS (
  SELECT 'payables' AS ledger, party, currency, gid, avg_lag_days, consistency, predictability
  FROM ap_prof WHERE error IS NULL
  UNION ALL
  SELECT 'receivables', party, currency, gid, avg_lag_days, consistency, predictability
  FROM ar_prof WHERE error IS NULL),
trend AS (
  SELECT ok.*, t.cutoff, t.recent_avg_lag, t.older_avg_lag, t.recent_avg_lag - t.older_avg_lag AS trend
  FROM ok LEFT JOIN t ON ok.ledger = t.ledger AND ok.gid = t.gid AND ok.party = t.party
                      AND ok.currency = t.currency)"""

BEHAVIOR_TREND_SQL = f"""WITH {_BOTH}, {_TREND}
SELECT ledger, party, currency, cutoff, recent_avg_lag, older_avg_lag, trend FROM trend"""

BEHAVIOR_INSIGHTS_SQL = f"""WITH {_BOTH}, {_TREND}
SELECT ledger, party, currency,
       list_filter([
         CASE WHEN avg_lag_days < -2 THEN 'early'
              WHEN avg_lag_days > CASE WHEN ledger = 'payables' THEN 5 ELSE 7 END THEN 'late'
              ELSE 'near_due' END,
         CASE WHEN consistency < 0.5 THEN 'consistent' ELSE 'inconsistent' END,
         CASE WHEN predictability > 0.7 THEN 'high_predictability'
              WHEN predictability > 0.4 THEN 'moderate_predictability' ELSE 'low_predictability' END,
         CASE WHEN trend > 2 THEN 'trending_later' WHEN trend < -2 THEN 'trending_earlier' END],
         lambda x: x IS NOT NULL) AS insights
FROM trend"""


def _at(date_col: str, offset: str) -> str:
    return (f"CASE WHEN m IS NOT NULL AND s IS NOT NULL THEN CAST({date_col} AS TIMESTAMP) + "
            f"to_microseconds(CAST(round(({offset}) * 86400000000.0) AS BIGINT)) END")


def _forecast(items: str, prof: str, party_col: str, ccy_col: str, date_col: str, level: str) -> str:
    return f"""
SELECT i.*,
       CASE WHEN v.party IS NOT NULL THEN '{level}' WHEN c.party IS NOT NULL THEN 'currency' ELSE 'none' END
         AS profile_level,
       CASE WHEN v.party IS NOT NULL THEN v.avg_lag_days ELSE c.avg_lag_days END AS m,
       CASE WHEN v.party IS NOT NULL THEN v.std_lag_days ELSE c.std_lag_days END AS s,
       CASE WHEN v.party IS NOT NULL THEN v.early_rate ELSE c.early_rate END AS early_probability,
       CASE WHEN v.party IS NOT NULL THEN v.predictability ELSE c.predictability END AS predictability
FROM {items} i
LEFT JOIN {prof} v ON v.gid = 0 AND v.error IS NULL AND v.party = i.{party_col} AND v.currency = i.{ccy_col}
LEFT JOIN {prof} c ON c.gid = 2 AND c.error IS NULL AND c.currency = i.{ccy_col}"""


def _bands(date_col: str, prefix: str) -> str:
    exp = _at(date_col, "m")
    return f"""{exp} AS expected_{prefix}_at,
       {_at(date_col, "m - 1.28 * s")} AS lower_80, {_at(date_col, "m + 1.28 * s")} AS upper_80,
       {_at(date_col, "m - 1.96 * s")} AS lower_95, {_at(date_col, "m + 1.96 * s")} AS upper_95,
       early_probability, predictability,
       CAST(floor(epoch_us({exp}) / 86400000000.0 - epoch_us(TIMESTAMP '2024-07-01') / 86400000000.0) AS INTEGER)
         AS days_to_{prefix}"""


_PAY_ITEMS = f"""
req AS (SELECT request_id, vendor, upper(trim(currency)) AS c, due_date FROM payment_requests),
pf AS ({_forecast("req", "ap_prof", "vendor", "c", "due_date", "vendor")})"""

_COL_ITEMS = f"""
open_ar AS (SELECT invoice_id, customer, currency, expected_payment_date FROM current_ar
            WHERE actual_payment_date IS NULL),
cf AS ({_forecast("open_ar", "ar_prof", "customer", "currency", "expected_payment_date", "customer")})"""

PAYMENT_TIMING_FORECAST_SQL = f"""WITH {CURRENT_AP}, {AP_PROFILES}, {_PAY_ITEMS}
SELECT request_id, profile_level, {_bands("due_date", "payment")} FROM pf"""

COLLECTION_TIMING_FORECAST_SQL = f"""WITH {CURRENT_AR}, {AR_PROFILES}, {_COL_ITEMS}
SELECT invoice_id, profile_level, {_bands("expected_payment_date", "collection")} FROM cf"""

CASH_FLOW_WINDOWS_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR}, {AP_PROFILES}, {AR_PROFILES}, {_PAY_ITEMS}, {_COL_ITEMS},
u AS (
  SELECT 'payment' AS side, CAST(request_id AS VARCHAR) AS id, days_to_payment AS days, predictability
  FROM (SELECT request_id, {_bands("due_date", "payment")} FROM pf)
  UNION ALL
  SELECT 'collection', invoice_id, days_to_collection, predictability
  FROM (SELECT invoice_id, {_bands("expected_payment_date", "collection")} FROM cf)),
w AS (
  SELECT *, CASE WHEN days IS NULL THEN NULL WHEN days <= 7 THEN 'immediate' WHEN days <= 30 THEN 'short_term'
                 WHEN days <= 90 THEN 'medium_term' ELSE 'long_term' END AS "window" FROM u)
SELECT side, id, days, "window",
       CASE WHEN "window" IS NULL THEN NULL ELSE list_filter([
         CASE "window" WHEN 'immediate' THEN 'plan_within_week' WHEN 'short_term' THEN 'plan_within_month'
                       WHEN 'medium_term' THEN 'plan_within_quarter' END,
         CASE WHEN predictability < 0.5 THEN 'low_predictability' ELSE 'high_predictability' END],
         lambda x: x IS NOT NULL) END AS advice
FROM w"""


def _portfolio(ledger_cte: str, prof_cte: str, ledger: str, prof: str, party: str, date_col: str, level: str,
               prefix: str, top: str) -> str:
    return f"""WITH {ledger_cte}, {prof_cte},
inv AS (SELECT invoice_id, {party}, currency, {date_col}, amount FROM {ledger}
        WHERE {date_col} BETWEEN DATE '2024-07-01' AND DATE '2024-09-29'),
f AS ({_forecast("inv", prof, party, "currency", date_col, level)}),
g AS (SELECT *, date_trunc('week', {_at(date_col, "m")})::DATE AS week_start FROM f),
tp AS (SELECT {party} AS name, sum(amount) AS t FROM inv GROUP BY 1),
tl AS (SELECT list(name ORDER BY t DESC, name)[1:5] AS l FROM tp)
SELECT week_start, count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       coalesce(avg(predictability) FILTER (WHERE profile_level <> 'none'), 0.0) AS mean_predictability,
       CAST(NULL AS VARCHAR[]) AS {top}
FROM g WHERE week_start IS NOT NULL GROUP BY week_start
UNION ALL
SELECT NULL, count(*), CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)),
       coalesce(avg(predictability) FILTER (WHERE profile_level <> 'none'), 0.0),
       coalesce((SELECT l FROM tl), [])
FROM g"""


PORTFOLIO_PAYMENT_FORECAST_SQL = _portfolio(CURRENT_AP, AP_PROFILES, "current_ap", "ap_prof", "vendor", "due_date",
                                            "vendor", "payment", "top_vendors")
PORTFOLIO_COLLECTION_FORECAST_SQL = _portfolio(CURRENT_AR, AR_PROFILES, "current_ar", "ar_prof", "customer",
                                               "expected_payment_date", "customer", "collection", "top_customers")
