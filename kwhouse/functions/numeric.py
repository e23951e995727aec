"""Decimal helpers.

All measures are fixed-point decimals; no float is used anywhere.  Spark's
``round`` on decimals rounds half away from zero, which is the rounding every
stored value uses.  Means are computed as ``round(sum / count, scale)`` on
decimals: Spark's ``avg`` of a decimal keeps only four extra digits, so rounding
its result again can be off by one unit for large groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str, dtype: DataType) -> Column:
    """NULL becomes zero of the column's own type."""
    return F.coalesce(_col(c), F.lit(0).cast(dtype))


# Costs above this many dollars were reported in cents.
CENTS_THRESHOLD = 1000


def cost_rule(c: Column | str) -> Column:
    """Cost reported in cents (above 1000) is divided by 100; NULL becomes 0.00.

    Any other value, negative ones included, is unchanged.  Result is
    decimal(8,2), rounded half away from zero.
    """
    cost = _col(c)
    rescaled = F.when(cost > CENTS_THRESHOLD, F.round(cost / F.lit(100), 2)).otherwise(cost)
    return F.coalesce(rescaled.cast(DecimalType(8, 2)), F.lit(0).cast(DecimalType(8, 2)))


def keep_unless(bad: Column) -> Column:
    """Filter condition that removes a row only when ``bad`` is true.

    A predicate that evaluates to NULL (a comparison with a missing value)
    keeps the row, as a SQL ``DELETE ... WHERE`` would.
    """
    return ~F.coalesce(bad, F.lit(False))


def mean_from_totals(
    total: Column, n: Column, scale: int = 2, dtype: DecimalType = DecimalType(18, 2)
) -> Column:
    """Exact mean of ``n`` values whose sum is ``total``, rounded half away from
    zero to ``scale`` decimals; NULL when ``n`` is 0.

    ``total`` must have at most ``scale`` decimals.  With ``S`` the total in
    units of the last decimal, the rounded mean is ``sign(S) * ((2|S| + n) div
    2n)``: integer arithmetic, exact for any number of rows (a rounded decimal
    quotient could round twice).
    """
    units = (total * F.lit(10**scale)).cast(DecimalType(38, 0))
    q = F.call_function("div", F.abs(units) * F.lit(2) + n, n * F.lit(2))
    signed = F.when(units < 0, -q).otherwise(q)
    value = signed.cast(DecimalType(38, 0)) / F.lit(10**scale)
    return F.when(n > 0, value).cast(dtype)
