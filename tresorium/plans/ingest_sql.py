"""Reference SQL (DuckDB dialect) for the merge and streaming-ingest jobs.

Merging every extract row into an empty table by the latest-version rule
gives the current ledger without its derived timing columns, and the rate
stream ends with exactly the clean rate table.
"""

from tresorium.plans.ledger_sql import CLEAN_FX, CURRENT_AP, CURRENT_AR

PAYABLES_UPSERT_SQL = f"""WITH {CURRENT_AP}
SELECT invoice_id, vendor, issue_date, due_date, amount, currency, actual_payment_date, recorded_at FROM current_ap"""

RECEIVABLES_UPSERT_SQL = f"""WITH {CURRENT_AR}
SELECT invoice_id, customer, issue_date, expected_payment_date, amount, currency, actual_payment_date, recorded_at
FROM current_ar"""

PAYABLES_STREAM_INGEST_SQL = PAYABLES_UPSERT_SQL
RECEIVABLES_STREAM_INGEST_SQL = RECEIVABLES_UPSERT_SQL
FX_QUOTES_STREAM_INGEST_SQL = f"WITH {CLEAN_FX} SELECT * FROM clean_fx"
