"""Treasury analytics on Spark.

From a payables ledger, a receivables ledger and daily FX quotes, the package
profiles payment and collection behaviour, forecasts cash timing and currency
moves, nets receipts against payments, recommends a payment date for every
invoice and compares payment strategies across a whole ledger.  Every operator
takes and returns Spark DataFrames; nothing is collected to the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
