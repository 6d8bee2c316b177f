"""Exact decimal arithmetic for engagement and revenue figures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Virtual revenue earned per view.
DEFAULT_REVENUE_PER_VIEW = Decimal("0.002")

RATE_TYPE = "decimal(10,4)"
REVENUE_TYPE = "decimal(15,2)"


def round_half_up(c: Column, type_name: str) -> Column:
    """Cast an exact decimal to ``type_name``, rounding half away from zero.

    A value too wide for the type gives NULL instead of failing the job.
    """
    return c.try_cast(type_name)


def engagement_rate(likes: Column, dislikes: Column, comments: Column, views: Column) -> Column:
    """(likes + dislikes + comments) / views as decimal(10,4); NULL at zero views.

    Operands are decimal(20,0), which leaves the quotient 18 decimal places before
    the single rounding to 4, so 1 interaction on 32 views gives 0.0313.
    """
    num = (likes.cast("decimal(20,0)") + dislikes.cast("decimal(20,0)")
           + comments.cast("decimal(20,0)")).cast("decimal(20,0)")
    den = views.cast("decimal(20,0)")
    return round_half_up(F.when(den != 0, F.try_divide(num, den)), RATE_TYPE)


def virtual_revenue(views: Column, rate: Decimal = DEFAULT_REVENUE_PER_VIEW) -> Column:
    """views * rate, computed exactly and rounded per row to cents."""
    return round_half_up(views.cast("decimal(20,0)") * F.lit(Decimal(rate)), REVENUE_TYPE)


def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator of two bigint-valued sums as decimal(10,4); NULL at zero."""
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    return round_half_up(F.when(den != 0, F.try_divide(num, den)), RATE_TYPE)


def mean_of_sum(total: Column, count: Column, type_name: str) -> Column:
    """total / count of a decimal sum with up to 4 places, rounded once to ``type_name``; NULL at count zero.

    The quotient keeps 17 places, so that no rounding happens twice for counts below 10^12.
    """
    n = count.cast("decimal(12,0)")
    return round_half_up(F.when(n != 0, F.try_divide(total.cast("decimal(24,4)"), n)), type_name)
