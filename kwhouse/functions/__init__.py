"""Column expressions shared by the operators: text standardization, decimal
rounding, exact means and the null-tolerant delete predicate."""

from kwhouse.functions.numeric import (
    cost_rule,
    keep_unless,
    mean_from_totals,
    zero_if_null,
)
from kwhouse.functions.text import standardize, title_case

__all__ = [
    "cost_rule",
    "keep_unless",
    "mean_from_totals",
    "standardize",
    "title_case",
    "zero_if_null",
]
