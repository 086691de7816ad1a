"""The unified transfer ledger, enriched transactions, and summaries of both."""
