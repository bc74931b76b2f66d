"""Reference SQL (DuckDB dialect) for the jobs over open items."""

from tresorium.plans.behavior_sql import COLLECTION_TIMING_FORECAST_SQL
from tresorium.plans.ledger_sql import CURRENT_AP, CURRENT_AR

AGED_BALANCES_SQL = f"""WITH {CURRENT_AP}, {CURRENT_AR},
items AS (
  SELECT 'payables' AS ledger, vendor AS party, currency, issue_date, due_date, actual_payment_date, amount, recorded_at
  FROM current_ap
  UNION ALL
  SELECT 'receivables', customer, currency, issue_date, expected_payment_date, actual_payment_date, amount, recorded_at
  FROM current_ar),
spans AS (SELECT ledger, min(issue_date) AS a, CAST(max(recorded_at) AS DATE) AS b FROM items GROUP BY 1),
days AS (SELECT ledger, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS month_end FROM spans)
SELECT ledger, month_end, party, currency,
       CASE WHEN month_end - due_date <= 0 THEN 'not_due' WHEN month_end - due_date <= 30 THEN '1-30'
            WHEN month_end - due_date <= 60 THEN '31-60' WHEN month_end - due_date <= 90 THEN '61-90'
            ELSE 'over_90' END AS bucket,
       count(*) AS invoices, CAST(sum(amount) AS DECIMAL(28,2)) AS open_amount
FROM days JOIN items USING (ledger)
WHERE month_end = last_day(month_end) AND issue_date <= month_end
  AND (actual_payment_date IS NULL OR actual_payment_date > month_end)
GROUP BY 1, 2, 3, 4, 5"""

DUPLICATE_INVOICES_SQL = f"""WITH {CURRENT_AP}
SELECT b.invoice_id, a.invoice_id AS matched_invoice_id, b.vendor, b.currency, b.amount,
       CAST(b.issue_date - a.issue_date AS INTEGER) AS days_apart,
       CASE WHEN a.actual_payment_date IS NOT NULL AND b.actual_payment_date IS NOT NULL THEN 'both_paid'
            WHEN a.actual_payment_date IS NULL AND b.actual_payment_date IS NULL THEN 'none_paid'
            ELSE 'one_paid' END AS status
FROM current_ap b JOIN current_ap a
  ON a.amount = b.amount AND a.currency = b.currency AND lower(trim(a.vendor)) = lower(trim(b.vendor))
WHERE b.amount > 0 AND (a.issue_date, a.invoice_id) < (b.issue_date, b.invoice_id) AND b.issue_date - a.issue_date <= 7
QUALIFY row_number() OVER (PARTITION BY b.invoice_id ORDER BY a.issue_date DESC, a.invoice_id DESC) = 1"""

COLLECTION_TIMING_BY_WEEK_SQL = f"""WITH forecast AS ({COLLECTION_TIMING_FORECAST_SQL}), {CURRENT_AR}
SELECT CAST(date_trunc('week', expected_collection_at) AS DATE) AS week_start, currency, count(*) AS receipts,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM forecast JOIN current_ar USING (invoice_id)
GROUP BY 1, 2"""
