"""Reusable relational steps: filters, projections, sums, unions and top-k.

Every function maps DataFrames to a DataFrame and leaves physical planning to
Catalyst. Key and measure columns are parameters, so the same steps run on
the stored quarterly tables or on raw facts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_period(df: DataFrame, year: int, quarter: int) -> DataFrame:
    """Rows of one ``(year, quarter)``; both are plain equalities that reach the scan."""
    return df.where((F.col("year") == F.lit(year)) & (F.col("quarter") == F.lit(quarter)))


def filter_category(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` ignoring case only (spaces still count)."""
    return df.where(F.lower(F.col(column)) == F.lower(F.lit(value)))


def filter_known(df: DataFrame, column: str, sentinel: str = "Unknown") -> DataFrame:
    """Drop NULLs and the placeholder value (compared ignoring case)."""
    c = F.col(column)
    return df.where(c.isNotNull() & (F.lower(c) != F.lower(F.lit(sentinel))))


def project_tagged(df: DataFrame, tag: str, columns: Mapping[str, str], tag_column: str = "category") -> DataFrame:
    """Select and rename ``columns`` (output name to input name) behind a constant label."""
    return df.select(F.lit(tag).alias(tag_column), *[F.col(src).alias(dst) for dst, src in columns.items()])


def unpivot_metrics(
    df: DataFrame, ids: Sequence[str], measures: Sequence[str], metric: str = "metric", value: str = "value"
) -> DataFrame:
    """Wide to long: one ``(metric, value)`` row per measure; values widen to double."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), metric, value)


def sum_by(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """``SUM`` of each measure (output name to input column) per key group."""
    return df.groupBy(*keys).agg(*[F.sum(src).alias(dst) for dst, src in measures.items()])


def union_levels(frames: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name; duplicates are kept."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sort_desc(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Descending sort with NULLs last on every key."""
    return df.orderBy(*[F.col(k).desc_nulls_last() for k in keys])


def top_order(value: str, tiebreak: Sequence[str] = ()) -> list[Column]:
    """Leaderboard order: value descending with NULLs last, then tie-breakers ascending, NULLs first."""
    return [F.col(value).desc_nulls_last(), *[F.col(t).asc_nulls_first() for t in tiebreak]]


def top_k(df: DataFrame, value: str, tiebreak: Sequence[str] = (), k: int = 10) -> DataFrame:
    """The ``k`` largest rows by ``value``; Spark plans this as a bounded top-k, not a full sort."""
    return df.orderBy(*top_order(value, tiebreak)).limit(k)


def rank_rows(df: DataFrame, value: str, tiebreak: Sequence[str] = (), k: int = 10, rank: str = "rank") -> DataFrame:
    """Top ``k`` rows numbered from 1 in leaderboard order.

    The limit runs first, so the global numbering window only ever sees ``k`` rows.
    """
    order = top_order(value, tiebreak)
    return top_k(df, value, tiebreak, k).withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], value: str, tiebreak: Sequence[str] = (), k: int = 10, rank: str = "rank"
) -> DataFrame:
    """The ``k`` largest rows within each group, numbered from 1.

    A rank-limited window: Spark keeps at most ``k`` rows per group on each
    partition before the shuffle, so a hot group costs no more than ``k`` rows.
    """
    w = Window.partitionBy(*groups).orderBy(*top_order(value, tiebreak))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(k))
