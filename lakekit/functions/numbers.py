"""Money and quantity expressions.

Amounts arrive as binary doubles that stand for two-place decimals. Arithmetic on them is done on the
exact decimal they represent and only the result is turned back into a double, so sums and rounded
values do not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """The exact two-place decimal that an amount stands for."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of amounts as a double; NULLs ignored, NULL when every amount is NULL."""
    return F.sum(money(c)).cast("double")


def money_avg(c: Column | str) -> Column:
    """Exact sum divided by the count of non-NULL amounts (never a mean of means)."""
    return F.try_divide(money_sum(c), F.count(_col(c)).cast("double"))


def unit_price(amount: Column | str, quantity: Column | str) -> Column:
    """Amount divided by quantity, rounded half away from zero to two places; NULL when undefined."""
    return F.round(F.try_divide(money(amount), _col(quantity)), 2).cast("double")


def discounted_amount(amount: Column | str, rate: float | str = "0.10") -> Column:
    """Amount less ``rate``, rounded half away from zero to two places."""
    factor = Decimal(1) - Decimal(str(rate))
    return F.round(money(amount) * F.lit(factor), 2).cast("double")


def bands(c: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by strict upper bounds: ``labels[i]`` when value < ``bounds[i]``; the last label otherwise.

    A NULL value falls through to the last label, as a SQL CASE does.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    v = _col(c)
    expr = F.when(v < F.lit(bounds[0]), F.lit(labels[0]))
    for b, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(v < F.lit(b), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def amount_band(c: Column | str, bounds: Sequence[float] = (200, 1000), labels: Sequence[str] = ("low", "medium", "high")) -> Column:
    """``low`` below 200, ``medium`` below 1000, ``high`` otherwise (NULL included)."""
    return bands(c, bounds, labels)


def quantity_band(c: Column | str) -> Column:
    """``single`` at exactly 1, ``small lot`` up to 3, ``large lot`` otherwise (NULL included)."""
    q = _col(c)
    return F.when(q == 1, F.lit("single")).when(q <= 3, F.lit("small lot")).otherwise(F.lit("large lot"))
