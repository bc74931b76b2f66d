"""Reference SQL (DuckDB dialect) for the recommendation jobs with the stand-in FX curve."""

from tresorium.plans.behavior_sql import AP_PROFILES
from tresorium.plans.fx_sql import CALENDAR
from tresorium.plans.ledger_sql import CURRENT_AP, CURRENT_AR

REQUESTS = """
req AS (SELECT request_id, invoice_id, vendor, amount, upper(trim(currency)) AS c, due_date,
               coalesce(len(payment_options), 0) = 0 AS is_default, payment_options AS po FROM payment_requests)"""


def options(requests: str) -> str:
    """Options of the requests defined by the CTE text ``requests`` (named ``req``)."""
    return f"""{requests},
opt0 AS (
  SELECT request_id, invoice_id, vendor, amount, c, due_date, is_default,
         unnest(CASE WHEN is_default THEN [due_date, due_date + 3, due_date + 7, due_date + 14] ELSE po END)
           AS option_date,
         unnest(generate_series(0, CASE WHEN is_default THEN 3 ELSE len(po) - 1 END)) AS position
  FROM req),
opt AS (SELECT *, CAST(option_date - due_date AS INTEGER) AS delay FROM opt0)"""


OPTIONS = options(REQUESTS)


def scored(requests: str) -> str:
    return SCORED_TEMPLATE.replace("{OPTIONS}", options(requests))


SCORED_TEMPLATE = """{OPTIONS},
pairs AS (SELECT DISTINCT currency_pair FROM fx_quotes),
pm AS (SELECT c, CASE WHEN c <> 'USD' AND 'USD/' || c IN (SELECT currency_pair FROM pairs) THEN 'USD/' || c
                      WHEN c <> 'USD' AND c || '/USD' IN (SELECT currency_pair FROM pairs) THEN c || '/USD' END AS fx_pair
       FROM (SELECT DISTINCT c FROM req)),
cspan AS (SELECT currency_pair, min(date) AS f, max(date) AS l FROM calendar GROUP BY 1),
anc AS (SELECT currency_pair, least(DATE '2024-07-01', l) AS ad, f FROM cspan WHERE DATE '2024-07-01' >= f),
curve AS (
  SELECT a.currency_pair, c.rate AS r, c30.rate AS r30, c.volatility_30d AS vol
  FROM anc a JOIN calendar c ON c.currency_pair = a.currency_pair AND c.date = a.ad
  LEFT JOIN calendar c30 ON c30.currency_pair = a.currency_pair AND c30.date = a.ad - 30
  WHERE a.ad - a.f + 1 >= 30),
fx AS (
  SELECT o.*, pm.fx_pair,
         CAST(least(CASE WHEN o.option_date - DATE '2024-07-01' < 0 THEN 1
                         ELSE o.option_date - DATE '2024-07-01' END, 30) AS INTEGER) AS horizon,
         cv.r, cv.r30, cv.vol
  FROM opt o LEFT JOIN pm USING (c) LEFT JOIN curve cv ON cv.currency_pair = pm.fx_pair),
fx2 AS (
  SELECT *,
         CASE WHEN fx_pair IS NULL THEN 'no_pair' WHEN horizon = 0 OR r IS NULL THEN 'failed' ELSE 'ok' END AS fx_status,
         CASE WHEN r30 IS NULL THEN r ELSE r + horizon * (r - r30) / 30.0 END AS p,
         coalesce(vol, 0.01) * sqrt(horizon / 30.0) AS adj
  FROM fx),
fx3 AS (
  SELECT *,
         CASE WHEN fx_status = 'ok' THEN 100.0 * (p - r) / r ELSE 0.0 END AS change_pct,
         CASE WHEN fx_status = 'ok' THEN least(1.0, greatest(0.0, 0.5 - 10 * (100.0 * (p - r) / r))) ELSE 0.5 END
           AS fx_score,
         CASE fx_status WHEN 'no_pair' THEN 0.5 WHEN 'failed' THEN 0.3
              ELSE least(1.0, greatest(0.0, 0.6 * greatest(0.0, 1 - 10 * 0.02) + 0.4 * greatest(0.0, 1 - 50 * adj)))
         END AS fx_confidence
  FROM fx2),
net AS (
  SELECT f.*,
         CAST(coalesce((SELECT sum(a.amount) FROM current_ar a WHERE a.currency = f.c
                        AND a.expected_payment_date BETWEEN f.option_date - 3 AND f.option_date + 3), 0)
              AS DECIMAL(28,2)) AS receipts
  FROM fx3 f),
net2 AS (
  SELECT *,
         CASE WHEN amount = 0 THEN 0.0 ELSE CAST(least(amount, receipts) AS DOUBLE) / CAST(amount AS DOUBLE) END
           AS offset_ratio
  FROM net),
beh AS (
  SELECT n.*, p.avg_lag_days AS m, p.std_lag_days AS s, p.predictability AS q
  FROM net2 n LEFT JOIN ap_prof p ON p.gid = 1 AND p.error IS NULL AND p.party = n.vendor),
allx AS (
  SELECT *,
         CASE WHEN amount = 0 THEN 0.5 ELSE 0.2 + 0.8 * offset_ratio END AS netting_score,
         CASE WHEN m IS NOT NULL AND s IS NOT NULL THEN greatest(0.0, 1 - abs(delay - m) / (s + 1)) END AS closeness,
         CASE WHEN delay > 0 THEN CAST(amount AS DOUBLE) * 0.0003 * delay ELSE 0.0 END AS capital_cost,
         CASE WHEN delay > 0 THEN least(delay / 30.0, 1.0) ELSE 0.0 END AS relative_cost,
         CASE WHEN fx_status = 'ok' THEN change_pct < 0 ELSE true END AS favourable
  FROM beh),
sc AS (
  SELECT *, CASE WHEN closeness IS NULL THEN 0.5 ELSE closeness * q + 0.5 * (1 - q) END AS behavior_score FROM allx),
scored AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(composite, 9) DESC, position) AS rk
  FROM (SELECT *, 0.4 * fx_score + 0.3 * netting_score + 0.2 * behavior_score + 0.1 * (1 - relative_cost)
                    AS composite FROM sc))"""

SCORED = scored(REQUESTS)

_BASE = f"{CURRENT_AP}, {CURRENT_AR}, {AP_PROFILES}, {CALENDAR}, {SCORED}"

PAYMENT_OPTIONS_SQL = f"""WITH {OPTIONS}
SELECT request_id, CAST(position AS INTEGER) AS position, option_date, delay, is_default FROM opt"""

OPTION_FX_SCORE_SQL = f"""WITH {_BASE}
SELECT request_id, CAST(position AS INTEGER) AS position, fx_pair, horizon, change_pct, fx_score, fx_confidence,
       favourable, fx_status FROM scored"""

OPTION_NETTING_SCORE_SQL = f"""WITH {_BASE}
SELECT request_id, CAST(position AS INTEGER) AS position, receipts, offset_ratio, netting_score FROM scored"""

OPTION_BEHAVIOR_SCORE_SQL = f"""WITH {_BASE}
SELECT request_id, CAST(position AS INTEGER) AS position, closeness, behavior_score FROM scored"""

OPTION_CAPITAL_COST_SQL = f"""WITH {OPTIONS}
SELECT request_id, CAST(position AS INTEGER) AS position,
       CASE WHEN delay > 0 THEN CAST(amount AS DOUBLE) * 0.0003 * delay ELSE 0.0 END AS capital_cost,
       CASE WHEN delay > 0 THEN least(delay / 30.0, 1.0) ELSE 0.0 END AS relative_cost FROM opt"""

BEST_PAYMENT_OPTION_SQL = f"""WITH {_BASE}
SELECT request_id, invoice_id, 'REC-' || invoice_id || '-20240701000000' AS recommendation_id,
       option_date AS payment_date, delay, composite AS confidence_score, change_pct AS expected_fx_change_pct,
       fx_score, netting_score, behavior_score, capital_cost, true AS override_allowed
FROM scored WHERE rk = 1"""

ALTERNATIVE_OPTIONS_SQL = f"""WITH {_BASE}
SELECT request_id, CAST(rk AS INTEGER) AS rank, option_date AS payment_date,
       CASE WHEN delay = 0 THEN 'on_time' WHEN delay > 0 THEN 'delay' ELSE 'early' END AS action,
       composite AS score,
       CASE WHEN relative_cost <= 0.7 AND fx_score >= 0.4 AND netting_score >= 0.4 THEN ['balanced']
            ELSE list_filter([CASE WHEN relative_cost > 0.7 THEN 'high_capital_cost' END,
                              CASE WHEN fx_score < 0.4 THEN 'unfavourable_fx' END,
                              CASE WHEN netting_score < 0.4 THEN 'weak_netting' END], lambda x: x IS NOT NULL)
       END AS tradeoffs
FROM scored WHERE rk BETWEEN 2 AND 4"""

RECOMMENDATION_EXPLANATIONS_SQL = f"""WITH {_BASE},
b AS (SELECT * FROM scored WHERE rk = 1),
m AS (SELECT b.request_id, max(o.composite) AS runner FROM b JOIN scored o
      ON o.request_id = b.request_id AND o.option_date <> b.option_date GROUP BY b.request_id)
SELECT b.request_id,
       CASE WHEN delay = 0 THEN 'pay_on_due' WHEN delay > 0 THEN 'delay' ELSE 'pay_early' END AS action,
       CAST(abs(delay) AS INTEGER) AS action_days,
       list_filter([CASE WHEN favourable THEN 'fx_benefit' END, CASE WHEN offset_ratio > 0.5 THEN 'strong_netting' END],
                   lambda x: x IS NOT NULL) AS benefits,
       CASE WHEN composite > 0.7 THEN 'high' WHEN composite > 0.4 THEN 'medium' ELSE 'low' END AS confidence_level,
       CASE WHEN fx_confidence > 0.6 THEN 'fx_confident' ELSE 'fx_limited' END AS fx_note,
       CASE WHEN capital_cost > 0 THEN 'capital_cost' ELSE 'no_capital_cost' END AS capital_note,
       composite - m.runner AS margin,
       CASE WHEN composite - m.runner > 0.1 THEN 'strong' WHEN composite - m.runner > 0.05 THEN 'moderate' END
         AS preference
FROM b LEFT JOIN m USING (request_id)"""

SIMILAR_PAYMENTS_SQL = f"""WITH {_BASE},
b AS (SELECT request_id, vendor, c, amount AS a, delay AS d FROM scored WHERE rk = 1),
cand AS (
  SELECT b.request_id, b.d, p.invoice_id, p.actual_payment_date, p.amount, p.payment_lag_days AS lag,
         row_number() OVER (PARTITION BY b.request_id ORDER BY p.due_date, p.invoice_id) AS r
  FROM b JOIN current_ap p ON p.vendor = b.vendor AND p.currency = b.c
   AND p.amount >= 0.5 * b.a AND p.amount <= 1.5 * b.a)
SELECT request_id, invoice_id AS example_invoice_id, actual_payment_date, amount,
       greatest(0.0, 1 - abs(lag - d) / 30.0) AS similarity,
       CASE WHEN abs(lag - d) <= 3 THEN 'similar' WHEN lag < d THEN 'paid_earlier' ELSE 'paid_later' END AS outcome
FROM cand WHERE r <= 3 AND lag IS NOT NULL AND greatest(0.0, 1 - abs(lag - d) / 30.0) > 0.3"""

PAYMENT_RAILS_SQL = f"""WITH {_BASE}
SELECT request_id, CASE WHEN delay >= 1 THEN 'stablecoin' ELSE 'bank_wire' END AS preferred_rail,
       CASE WHEN delay > 7 THEN 'bank_wire' END AS fallback_rail,
       CAST(CASE WHEN delay > 7 THEN delay END AS INTEGER) AS fallback_wait_days
FROM scored WHERE rk = 1"""
