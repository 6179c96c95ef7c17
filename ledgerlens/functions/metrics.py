"""Scalar arithmetic used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trend labels and the growth band, in percent, that separates them.
GROWING = "Growing"
STABLE = "Stable"
DECLINING = "Declining"
TREND_BAND = 5


def growth_percent(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100``; NULL when previous is NULL or 0."""
    return F.try_divide(current - previous, previous) * F.lit(100)


def percent_of(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double; NULL when whole is NULL or 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100)


def classify_trend(growth: Column, band: float = TREND_BAND) -> Column:
    """'Growing' above the band, 'Stable' within it (inclusive), else 'Declining'.

    NULL growth (a first period or a zero base) falls through to 'Declining'.
    """
    return (
        F.when(growth > F.lit(band), F.lit(GROWING))
        .when(growth.between(-band, band), F.lit(STABLE))
        .otherwise(F.lit(DECLINING))
    )


def round_rate(c: Column, scale: int = 2) -> Column:
    """Round half away from zero to ``scale`` decimals."""
    return F.round(c, scale)


def period_index(year: Column, quarter: Column) -> Column:
    """Quarters since year 0: ``year * 4 + quarter - 1``; consecutive quarters differ by 1."""
    return year * F.lit(4) + quarter - F.lit(1)
