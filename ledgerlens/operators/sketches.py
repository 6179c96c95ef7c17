"""Quantiles from small stored sketches that merge over any span of years.

A KLL sketch keeps a bounded sample of the values it has seen, whatever their
number. One sketch is stored for every group and quarter; quantiles over many years
then merge a few sketches and never read the figures again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that a sketch keeps in its top level; ranks are then off by about 0.4% of all values.
SKETCH_SIZE = 800


def quarterly_sketches(df: DataFrame, group: str, value: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch of ``value`` for every ``group``, year and quarter; NULL and NaN values are left out."""
    known = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    return known.groupBy(group, "year", "quarter").agg(F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(size)).alias("sketch"))


def year_spans(sketches: DataFrame) -> DataFrame:
    """Every span (``first_year``, ``last_year``) within the years of ``sketches``."""
    ends = sketches.agg(F.min("year").alias("low"), F.max("year").alias("high")).where("low IS NOT NULL")
    starts = ends.select("high", F.explode(F.sequence("low", "high")).alias("first_year"))
    return starts.select("first_year", F.explode(F.sequence("first_year", "high")).alias("last_year"))


def span_quantiles(sketches: DataFrame, group: str, spans: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Quantiles of every ``group`` over each of ``spans``, with the number of values ``n``.

    Quarters are merged to years first, so a span takes up one sketch a year. Spans in which a
    group has no values give no row.
    """
    years = sketches.groupBy(group, "year").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    wanted = spans.distinct().withColumn("year", F.explode(F.sequence("first_year", "last_year")))
    merged = years.join(wanted, "year").groupBy(group, "first_year", "last_year").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    quantile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(float(p)))
    return merged.select(
        group, "first_year", "last_year", F.kll_sketch_get_n_double("sketch").alias("n"), *(quantile(p).alias(name) for name, p in probs.items())
    )
