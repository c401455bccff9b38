"""Readers and writers: base tables, ledger text, institution responses, published tables."""
