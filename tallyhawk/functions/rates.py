"""Ratio metrics.

Both rates divide as doubles after exact decimal or integer aggregation, and
are NULL when the denominator is NULL or zero (never an error or infinity).
Neither is scaled to a percentage, and both can exceed 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL for a NULL or zero denominator."""
    return F.when(denominator != F.lit(0),
                  numerator.cast("double") / denominator.cast("double"))


def return_rate(return_value: Column, order_value: Column) -> Column:
    """Return value over order value; a missing return value counts as 0.

    Returns opened in a window are divided by orders placed in it: different
    cohorts, so the rate can exceed 1.
    """
    return ratio(F.coalesce(return_value, F.lit(0)), order_value)


def review_rate(review_count: Column, order_count: Column) -> Column:
    """Share of orders sent to manual review; NULL without orders."""
    return ratio(review_count, order_count)
