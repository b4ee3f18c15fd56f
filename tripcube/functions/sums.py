"""Sums of money that do not depend on the order of their rows.

Adding doubles gives slightly different results in every order, so the same
trips would yield other bits on another cluster.  Whole dollars, what is left of
them in steps of 2**-30, and what is left of those in steps of 2**-52 are therefore
added as integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COARSE, FINE = float(1 << 30), float(1 << 22)


def money_parts(amount: str | Column) -> list[Column]:
    """A double column as three integers; those of many rows add up exactly."""
    value = F.col(amount) if isinstance(amount, str) else amount
    dollars = F.floor(value)
    left = (value - dollars) * COARSE
    return [dollars, F.floor(left), F.round((left - F.floor(left)) * FINE).cast("bigint")]


def money_total(sums: list[Column]) -> Column:
    """The double that three sums of :func:`money_parts` stand for."""
    dollars, left, rest = (s.cast("double") for s in sums)
    return dollars + left / COARSE + rest / (COARSE * FINE)


def exact_sum(amount: str | Column) -> Column:
    """Sum of a double column (an aggregate); NULLs are skipped, and no value
    at all gives NULL."""
    return money_total([F.sum(part) for part in money_parts(amount)])
