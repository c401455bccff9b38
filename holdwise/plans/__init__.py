"""Query plans: valuation, allocation, history, reports, checks, ledger and ingest jobs."""
