"""Quarterly series: previous-period lookups, running stacks and chart extents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD = ("year", "quarter")


def previous_period(df: DataFrame, keys: Sequence[str], value: str, out: str = "prev") -> DataFrame:
    """Add the value of the same key group at its latest earlier observed quarter.

    Missing quarters are stepped over, not filled. Expects one row per key
    group and quarter (an aggregate), so the window partitions are small.
    """
    w = Window.partitionBy(*keys).orderBy(*PERIOD)
    return df.withColumn(out, F.lag(value).over(w))


def previous_row(df: DataFrame, keys: Sequence[str], value: str, tiebreak: Sequence[str], out: str = "prev") -> DataFrame:
    """Add the value of the preceding row in ``keys`` ordered by period, then ``tiebreak``.

    Used where the partition is coarser than the rows (a brand across all
    states), so the order needs tie-breakers to be deterministic. Rows are
    ordered within each quarter; only a quarter's first row looks at the last
    row of the quarter before, of which there is one per key group.
    """
    block = [*keys, *PERIOD]
    last = df.groupBy(*block).agg(F.max_by(value, F.struct(*tiebreak)).alias("_last"))
    before = previous_period(last, keys, "_last", "_before").drop("_last")
    w = Window.partitionBy(*block).orderBy(*tiebreak)
    placed = df.withColumn("_row", F.row_number().over(w)).withColumn(out, F.lag(value).over(w))
    found = F.when(F.col("_row") == 1, F.col("_before")).otherwise(F.col(out))
    return placed.join(before, block).select(*df.columns, found.alias(out))


def stack_series(df: DataFrame, x: str, order: Sequence[str], value: str, out: str = "stacked_top") -> DataFrame:
    """Running total of ``value`` at each ``x`` across series in ``order`` (stacked area heights)."""
    w = Window.partitionBy(x).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def series_totals(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Bar extents: positive and negative parts summed separately, and their net.

    Each part is 0 when there is nothing on that side; NULL values are ignored.
    """
    v = F.col(value)
    pos = F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0.0))
    neg = F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0.0))
    return (
        df.groupBy(*keys)
        .agg(pos.alias("positive_total"), neg.alias("negative_total"))
        .withColumn("net_total", F.col("positive_total") + F.col("negative_total"))
    )


def hierarchy_totals(
    df: DataFrame, path: Sequence[str], measures: dict[str, F.Column], level_names: Sequence[str]
) -> DataFrame:
    """Totals at every prefix of ``path`` (treemap and sunburst nodes), without a grand total.

    One ``rollup`` pass; ``level_names[i]`` labels rows keyed by the first
    ``i + 1`` path columns, and deeper columns are NULL on shallower rows.
    """
    depth = len(path)
    rolled = df.rollup(*path).agg(*[m.alias(name) for name, m in measures.items()], F.grouping_id().alias("_gid"))
    level = F.lit(None).cast("string")
    for i in range(depth):
        gid = (1 << (depth - i - 1)) - 1
        level = F.when(F.col("_gid") == F.lit(gid), F.lit(level_names[i])).otherwise(level)
    return rolled.where(F.col("_gid") != F.lit((1 << depth) - 1)).withColumn("level", level).drop("_gid")
