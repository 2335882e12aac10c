"""Reusable relational patterns built from DataFrame operators."""

from skyledger.operators.relational import (
    not_in_filter,
    rows_at_extreme,
    top_one,
    top_per_group,
)

__all__ = ["not_in_filter", "rows_at_extreme", "top_one", "top_per_group"]
