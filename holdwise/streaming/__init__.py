"""Structured Streaming jobs: continuous ingest, ledger load and table refresh.

No job sets a watermark: balances are levels that a back-dated correction may replace
however old it is, so late rows are always accepted. Each micro-batch writes only under
its own `batch_id=<n>` folders with overwrite, and reads state only from earlier
batches, so a batch replayed after a failure or restart rewrites exactly what it wrote
before and changes nothing else.
"""
