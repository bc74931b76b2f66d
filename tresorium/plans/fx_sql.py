"""Reference SQL (DuckDB dialect) for the FX series jobs, over the raw extracts."""

from tresorium.plans.ledger_sql import CLEAN_FX, CURRENT_AP, CURRENT_AR, FLOWS_30, BY_BUCKET, BY_CURRENCY

CALENDAR = f"""{CLEAN_FX},
kept AS (SELECT currency_pair FROM clean_fx GROUP BY 1 HAVING count(*) >= 30),
span AS (SELECT currency_pair, min(date) AS f, max(date) AS l FROM clean_fx
         WHERE currency_pair IN (SELECT currency_pair FROM kept) GROUP BY 1),
days AS (SELECT currency_pair, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
cal0 AS (SELECT d.currency_pair, d.date, c.rate, c.volatility_30d, c.date IS NOT NULL AS is_quoted
         FROM days d LEFT JOIN clean_fx c USING (currency_pair, date)),
calendar AS (
  SELECT currency_pair, date,
         last_value(rate IGNORE NULLS) OVER w AS rate,
         last_value(volatility_30d IGNORE NULLS) OVER w AS volatility_30d,
         is_quoted,
         row_number() OVER (PARTITION BY currency_pair ORDER BY date) - 1 AS i
  FROM cal0
  WINDOW w AS (PARTITION BY currency_pair ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

FX_DAILY_CALENDAR_SQL = f"""WITH {CALENDAR}
SELECT currency_pair, date, rate, volatility_30d, is_quoted FROM calendar"""

FX_RATE_ASOF_SQL = f"""WITH {CLEAN_FX},
q AS (SELECT currency_pair, date AS rate_date, rate FROM clean_fx WHERE rate IS NOT NULL)
SELECT r.request_id, r.currency_pair, r.prediction_date, q.rate_date, q.rate
FROM forecast_requests r ASOF LEFT JOIN q ON q.currency_pair = r.currency_pair AND q.rate_date <= r.prediction_date"""

_MOMENTUM = """
mom AS (
  SELECT currency_pair, 7 AS days_ahead, count(*) AS n,
         count(*) FILTER (WHERE i >= 30 AND fut IS NOT NULL) AS trials,
         count(*) FILTER (WHERE i >= 30 AND fut IS NOT NULL
                          AND coalesce(rate > prev, false) = coalesce(fut > rate, false)) AS hits,
         avg(volatility_30d) AS mv
  FROM (SELECT *, lag(rate) OVER w AS prev, lead(rate, 7) OVER w AS fut FROM calendar
        WINDOW w AS (PARTITION BY currency_pair ORDER BY date))
  GROUP BY currency_pair),
momentum AS (
  SELECT currency_pair, CAST(days_ahead AS INTEGER) AS days_ahead,
         CASE WHEN n >= 37 THEN trials END AS trials, CASE WHEN n >= 37 THEN hits END AS hits,
         CASE WHEN n >= 37 THEN CASE WHEN trials = 0 THEN 0.0 ELSE hits / trials END END AS hit_rate,
         CASE WHEN n >= 37 THEN mv END AS mean_volatility,
         CASE WHEN n < 37 THEN 'insufficient_data' END AS error
  FROM mom)"""

FX_MOMENTUM_BACKTEST_SQL = f"WITH {CALENDAR}, {_MOMENTUM} SELECT * FROM momentum"

_FEATURES = """
feats AS (
  SELECT currency_pair, date, rate, i,
         [lag(rate, 1) OVER w, lag(rate, 2) OVER w, lag(rate, 3) OVER w, lag(rate, 5) OVER w,
          lag(rate, 7) OVER w, lag(rate, 14) OVER w, lag(rate, 21) OVER w, lag(rate, 30) OVER w,
          CASE WHEN count(rate) OVER w7 = 7 THEN avg(rate) OVER w7 END,
          CASE WHEN count(rate) OVER w30 = 30 THEN avg(rate) OVER w30 END,
          CASE WHEN count(rate) OVER w7 = 7 THEN stddev_samp(rate) OVER w7 END,
          CASE WHEN count(rate) OVER w30 = 30 THEN stddev_samp(rate) OVER w30 END,
          rate / lag(rate, 1) OVER w - 1, rate / lag(rate, 7) OVER w - 1, rate / lag(rate, 30) OVER w - 1,
          rate / lag(rate, 7) OVER w - 1, rate / lag(rate, 30) OVER w - 1,
          CASE WHEN count(rate) OVER w7 = 7 THEN stddev_samp(rate) OVER w7 / avg(rate) OVER w7 END,
          CASE WHEN count(rate) OVER w30 = 30 THEN stddev_samp(rate) OVER w30 / avg(rate) OVER w30 END
         ] AS features,
         lead(rate, 7) OVER w / rate - 1 AS target
  FROM calendar
  WINDOW w AS (PARTITION BY currency_pair ORDER BY date),
         w7 AS (PARTITION BY currency_pair ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY currency_pair ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))"""

FX_FEATURES_SQL = f"""WITH {CALENDAR}, {_FEATURES}
SELECT currency_pair, date, features, target FROM feats WHERE i >= 30"""

FX_TRAINING_SET_SQL = f"""WITH {CALENDAR}, {_FEATURES},
keep AS (SELECT currency_pair FROM calendar WHERE date <= DATE '2024-07-01' GROUP BY 1 HAVING count(*) >= 60),
rows AS (SELECT currency_pair, date, features, target FROM feats
         WHERE i >= 30 AND date + 7 <= DATE '2024-07-01' AND target IS NOT NULL
           AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))
           AND currency_pair IN (SELECT currency_pair FROM keep)),
r AS (SELECT *, row_number() OVER (PARTITION BY currency_pair ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY currency_pair) AS n FROM rows),
s AS (SELECT *, CASE WHEN rn > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r WHERE n >= 30),
long AS (SELECT currency_pair, date, split, target, unnest(features) AS x, unnest(generate_series(1, 19)) AS j
         FROM s),
st AS (SELECT currency_pair, j, avg(x) AS m, stddev_pop(x) AS sd FROM long WHERE split = 'train' GROUP BY 1, 2),
z AS (SELECT l.*, CASE WHEN sd = 0 THEN x - m ELSE (x - m) / sd END AS z FROM long l JOIN st USING (currency_pair, j))
SELECT currency_pair, date, any_value(split) AS split, list(z ORDER BY j) AS scaled, any_value(target) AS target
FROM z GROUP BY currency_pair, date"""

_ANCHORED = """
cspan AS (SELECT currency_pair, min(date) AS f, max(date) AS l FROM calendar GROUP BY 1),
a AS (SELECT q.*, CASE WHEN q.prediction_date >= s.f THEN least(q.prediction_date, s.l) END AS ad, s.f
      FROM forecast_requests q LEFT JOIN cspan s USING (currency_pair)),
v AS (
  SELECT a.*, c.rate AS r, coalesce(c.volatility_30d, 0.01) AS vol, c30.rate AS r30,
         CASE WHEN c30.rate IS NULL THEN c.rate ELSE c.rate + days_ahead * (c.rate - c30.rate) / 30.0 END AS p,
         coalesce(c.volatility_30d, 0.01) * sqrt(days_ahead / 30.0) AS adj,
         CASE WHEN abs(confidence_level - 0.80) < 1e-9 THEN 1.28 WHEN abs(confidence_level - 0.90) < 1e-9 THEN 1.645
              WHEN abs(confidence_level - 0.95) < 1e-9 THEN 1.96 WHEN abs(confidence_level - 0.99) < 1e-9 THEN 2.576
         END AS z
  FROM a LEFT JOIN calendar c ON c.currency_pair = a.currency_pair AND c.date = a.ad
         LEFT JOIN calendar c30 ON c30.currency_pair = a.currency_pair AND c30.date = a.ad - 30
  WHERE days_ahead BETWEEN 1 AND 30 AND ad IS NOT NULL AND ad - f + 1 >= 30),
valid AS (SELECT * FROM v WHERE z IS NOT NULL)"""

FX_FORECAST_BANDS_SQL = f"""WITH {CALENDAR}, {_ANCHORED}
SELECT request_id, r AS current_rate, p AS predicted_rate, adj AS adjusted_volatility,
       p - z * adj * r AS lower_bound, p + z * adj * r AS upper_bound FROM valid"""

FX_FORECAST_CONFIDENCE_SQL = f"""WITH {CALENDAR}, {_ANCHORED},
c AS (SELECT request_id, adj, least(1.0, greatest(0.0, 0.6 * greatest(0.0, 1 - 10 * 0.02)
                                          + 0.4 * greatest(0.0, 1 - 50 * adj))) AS conf FROM valid)
SELECT request_id, adj AS adjusted_volatility, 0.02 AS mean_error, conf AS prediction_confidence,
       CASE WHEN conf > 0.7 THEN 'high' WHEN conf > 0.4 THEN 'medium' ELSE 'low' END AS confidence_band FROM c"""

FX_DELAY_SIGNAL_SQL = f"""WITH {CALENDAR}, {_ANCHORED},
c AS (SELECT request_id, 100.0 * (p - r) / r AS ch FROM valid)
SELECT request_id, ch AS rate_change_pct, ch > 0.1 AS is_delay_favorable,
       CASE WHEN ch > 0.1 THEN ch ELSE 0.0 END AS expected_improvement_pct,
       CASE WHEN ch > 0 THEN 'appreciation' ELSE 'depreciation' END AS direction,
       CASE WHEN ch > 0.1 THEN 'delay_favourable' ELSE 'delay_not_recommended' END AS reason_code FROM c"""

PAYABLES_USD_EQUIVALENT_SQL = f"""WITH {CURRENT_AP}, {CLEAN_FX},
pairs AS (SELECT DISTINCT currency_pair FROM fx_quotes WHERE strpos(currency_pair, '/') > 0),
m AS (SELECT c.currency, coalesce(p1.currency_pair, p2.currency_pair) AS fx_pair,
             p1.currency_pair IS NOT NULL AS inverse
      FROM (SELECT DISTINCT currency FROM current_ap) c
      LEFT JOIN pairs p1 ON p1.currency_pair = 'USD/' || c.currency
      LEFT JOIN pairs p2 ON p2.currency_pair = c.currency || '/USD'),
inv AS (SELECT a.invoice_id, a.currency, a.amount, a.issue_date, m.fx_pair, m.inverse
        FROM current_ap a LEFT JOIN m USING (currency)),
q AS (SELECT currency_pair, date AS rate_date, rate FROM clean_fx WHERE rate IS NOT NULL),
j AS (SELECT inv.*, q.rate_date, q.rate FROM inv ASOF LEFT JOIN q
      ON q.currency_pair = inv.fx_pair AND q.rate_date <= inv.issue_date)
SELECT invoice_id, currency, amount,
       CASE WHEN currency <> 'USD' AND rate IS NOT NULL THEN fx_pair END AS fx_pair,
       CASE WHEN currency = 'USD' THEN issue_date WHEN rate IS NOT NULL THEN rate_date END AS fx_date,
       CASE WHEN currency = 'USD' THEN CAST(amount AS DOUBLE)
            WHEN rate IS NOT NULL AND inverse THEN CAST(amount AS DOUBLE) / rate
            WHEN rate IS NOT NULL THEN CAST(amount AS DOUBLE) * rate END AS usd_amount
FROM j"""

PORTFOLIO_OVERVIEW_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR}, {FLOWS_30}, {BY_CURRENCY}, {BY_BUCKET}, {CALENDAR},
{_MOMENTUM},
ap AS (SELECT count(*) AS ap_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS ap_total FROM current_ap),
ar AS (SELECT count(*) AS ar_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS ar_total FROM current_ar),
up AS (SELECT count(*) AS upcoming_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS upcoming_total
       FROM current_ap WHERE due_date <= DATE '2024-07-31'),
eff AS (SELECT CASE WHEN sum(gross) = 0 THEN 0.0 ELSE CAST(sum("offset") AS DOUBLE) / CAST(sum(gross) AS DOUBLE) END
               AS netting_efficiency FROM by_bucket)
SELECT ap_count, ap_total, ar_count, ar_total, CAST(ar_total - ap_total AS DECIMAL(29,2)) AS net_position,
       CASE WHEN ap_count = 0 THEN NULL ELSE 100.0 * CAST(ar_total - ap_total AS DOUBLE) / ap_count END
         AS net_per_payable,
       upcoming_count, upcoming_total,
       coalesce((SELECT hit_rate FROM momentum WHERE currency_pair = 'USD/EUR'), 0.5) AS fx_hit_rate,
       netting_efficiency
FROM ap, ar, up, eff"""

RECEIVABLES_USD_EQUIVALENT_SQL = (PAYABLES_USD_EQUIVALENT_SQL.replace(CURRENT_AP, CURRENT_AR)
                                  .replace("current_ap", "current_ar"))

OPEN_FX_EXPOSURE_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR}, {CLEAN_FX},
oap AS (SELECT currency, sum(amount) AS p, count(*) AS pc FROM current_ap
        WHERE issue_date <= DATE '2024-07-01' AND (actual_payment_date IS NULL OR actual_payment_date > DATE '2024-07-01')
        GROUP BY 1),
oar AS (SELECT currency, sum(amount) AS r, count(*) AS rc FROM current_ar
        WHERE issue_date <= DATE '2024-07-01' AND (actual_payment_date IS NULL OR actual_payment_date > DATE '2024-07-01')
        GROUP BY 1),
b AS (SELECT coalesce(oap.currency, oar.currency) AS currency, CAST(coalesce(p, 0) AS DECIMAL(28,2)) AS p,
             CAST(coalesce(r, 0) AS DECIMAL(28,2)) AS r, coalesce(pc, 0) AS pc, coalesce(rc, 0) AS rc
      FROM oap FULL JOIN oar ON oap.currency = oar.currency),
pairs AS (SELECT DISTINCT currency_pair FROM fx_quotes WHERE strpos(currency_pair, '/') > 0),
m AS (SELECT b.*, coalesce(p1.currency_pair, p2.currency_pair) AS fx_pair, p1.currency_pair IS NOT NULL AS inverse,
             DATE '2024-07-01' AS as_of
      FROM b LEFT JOIN pairs p1 ON p1.currency_pair = 'USD/' || b.currency
      LEFT JOIN pairs p2 ON p2.currency_pair = b.currency || '/USD'),
q AS (SELECT currency_pair, date AS rate_date, rate FROM clean_fx WHERE rate IS NOT NULL),
j AS (SELECT m.*, q.rate_date, q.rate FROM m ASOF LEFT JOIN q ON q.currency_pair = m.fx_pair AND q.rate_date <= m.as_of)
SELECT currency, p AS open_payables, r AS open_receivables, CAST(r - p AS DECIMAL(29,2)) AS net_exposure,
       pc AS open_payable_count, rc AS open_receivable_count,
       CASE WHEN currency <> 'USD' AND rate IS NOT NULL THEN fx_pair END AS fx_pair,
       CASE WHEN currency <> 'USD' AND rate IS NOT NULL THEN rate_date END AS fx_date,
       CASE WHEN currency = 'USD' THEN CAST(p AS DOUBLE) WHEN rate IS NOT NULL AND inverse THEN CAST(p AS DOUBLE) / rate
            WHEN rate IS NOT NULL THEN CAST(p AS DOUBLE) * rate END AS open_payables_usd,
       CASE WHEN currency = 'USD' THEN CAST(r AS DOUBLE) WHEN rate IS NOT NULL AND inverse THEN CAST(r AS DOUBLE) / rate
            WHEN rate IS NOT NULL THEN CAST(r AS DOUBLE) * rate END AS open_receivables_usd,
       CASE WHEN currency = 'USD' THEN CAST(r - p AS DOUBLE)
            WHEN rate IS NOT NULL AND inverse THEN CAST(r - p AS DOUBLE) / rate
            WHEN rate IS NOT NULL THEN CAST(r - p AS DOUBLE) * rate END AS net_exposure_usd
FROM j"""
