"""Reusable relational operators: as-of lookups, bucketed range joins, gap-free numbering."""

from holdwise.operators.asof import coverage_days, latest_by, range_join

__all__ = ["coverage_days", "latest_by", "range_join"]
