"""Statistics over report rows: order statistics, box plots, trends and segments.

Exact order statistics never gather a group into one task: values are
range-partitioned across all tasks, each task counts its share per group,
and a row's global rank is its partition's offset plus its position within
the partition. Only the handful of rows at the wanted ranks are kept.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Interquartile-range multiple that places the box-plot whiskers.
WHISKER_IQR = 1.5


def global_ranks(df: DataFrame, group: str, order: Sequence[str], rank: str = "_rank") -> DataFrame:
    """Add the 0-based rank of every row within its ``group`` in ``order`` (ascending).

    Rows are range-partitioned on ``(group, *order)`` so a large group is
    spread over many tasks; per-partition counts give each partition's
    starting offset within the group. The ranged rows are checkpointed once:
    both the counts and the ranks read that copy, since a second range
    partitioning could draw its bounds elsewhere.
    """
    ranged = df.repartitionByRange(F.col(group), *[F.col(c) for c in order]).withColumn(
        "_pid", F.spark_partition_id()
    ).checkpoint()
    counts = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    within = Window.partitionBy("_pid", group).orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(within) - 1)
    return (
        local.join(offsets, ["_pid", group])
        .withColumn(rank, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_offset", "_local")
    )


def exact_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Linear-interpolation quantiles per group: position ``p * (n - 1)`` between neighbours.

    Returns one row per group with ``n`` and one column per entry of ``probs``.
    """
    vals = df.select(group, value).where(F.col(value).isNotNull())
    ranked = global_ranks(vals, group, [value])
    sizes = vals.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    wanted = []
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("n") - 1)
        lo = F.floor(pos).cast("long")
        wanted.append(
            sizes.select(
                group,
                "n",
                F.lit(name).alias("_q"),
                lo.alias("_lo"),
                F.least(lo + 1, F.col("n") - 1).alias("_hi"),
                (pos - F.floor(pos)).alias("_frac"),
            )
        )
    targets = wanted[0]
    for w in wanted[1:]:
        targets = targets.unionByName(w)
    # One target row per wanted rank, so the join is an equi-join on (group, rank)
    # and never funnels a whole group into one task.
    targets = targets.withColumnRenamed(group, "_tg").withColumn(
        "_r", F.explode(F.array_distinct(F.array("_lo", "_hi")))
    )
    picked = ranked.join(
        targets, (F.col(group) == F.col("_tg")) & (F.col("_rank") == F.col("_r"))
    ).select(F.col("_tg").alias("_group"), "n", "_q", "_lo", "_hi", "_frac", "_rank", F.col(value).alias("_v"))
    picked = picked.withColumnRenamed("_group", group)
    per_q = picked.groupBy(group, "n", "_q").agg(
        F.max(F.when(F.col("_rank") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_rank") == F.col("_hi"), F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    interpolated = per_q.withColumn("_x", F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
    return interpolated.groupBy(group, "n").pivot("_q", list(probs)).agg(F.first("_x"))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot statistics per group: quartiles, whiskers within 1.5 IQR and outlier counts.

    The (group, value) pairs are checkpointed once, since the ranking, the
    group sizes and the whiskers each read them.
    """
    df = df.select(group, value).where(F.col(value).isNotNull()).checkpoint()
    quartiles = exact_quantiles(df, group, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    low = F.col("q1") - WHISKER_IQR * F.col("iqr")
    high = F.col("q3") + WHISKER_IQR * F.col("iqr")
    fences = quartiles.select(group, low.alias("_low"), high.alias("_high"))
    v = F.col(value)
    whiskers = (
        df.where(v.isNotNull())
        .join(fences, group)
        .groupBy(group)
        .agg(
            F.min(F.when(v >= F.col("_low"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("_high"), v)).alias("upper_whisker"),
            F.count_if((v < F.col("_low")) | (v > F.col("_high"))).alias("outliers"),
        )
    )
    return quartiles.join(whiskers, group).select(
        group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def approx_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch; rank error at most ``n / accuracy``."""
    names = list(probs)
    vals = df.where(F.col(value).isNotNull())
    sketch = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [probs[k] for k in names], accuracy).alias("_qs"),
    )
    return sketch.select(group, "n", *[F.col("_qs")[i].alias(k) for i, k in enumerate(names)])


def linear_trend(df: DataFrame, keys: Sequence[str], t: str, y: str, min_points: int = 3) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * t`` per key group, and the next step's forecast.

    Uses Spark's streaming covariance aggregates, which stay accurate when
    ``t`` is large, and needs one pass with partial aggregation.
    """
    fit = (
        df.where(F.col(y).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.regr_slope(y, t).alias("slope"),
            F.regr_intercept(y, t).alias("intercept"),
            F.max(t).alias("_last"),
        )
        .where(F.col("points") >= min_points)
    )
    return fit.withColumn("_next", F.col("_last") + 1).withColumn(
        "forecast", F.col("intercept") + F.col("slope") * F.col("_next")
    )


def _standardised(c: str, mean: float, std: float) -> Column:
    return (F.col(c) - F.lit(mean)) / F.lit(std) if std > 0 else F.lit(0.0)


def kmeans_segments(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    features: Sequence[str],
    init_order: Sequence[str],
    k: int = 4,
    max_rounds: int = 100,
) -> DataFrame:
    """Lloyd's k-means over standardised features with a deterministic start.

    Features are standardised to zero mean and unit population deviation.
    Initial centre ``i`` is the row at position ``floor(i * n / k)`` of
    ``init_order``. Each round assigns rows to the nearest centre (ties to
    the lower index) and moves centres to their members' means; an empty
    segment keeps its centre. It ends when no row changes its segment. Only the ``k`` centres reach the driver; the
    rows stay distributed, checkpointed once so every round rereads them.
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(f).alias(f"s_{f}") for f in features],
    ).first()
    n = stats["n"]
    if n == 0:
        return df.select(key, F.lit(None).cast("int").alias("segment"), F.lit(None).cast("double").alias("distance"))
    k = min(k, n)
    cols = [f"_z{i}" for i in range(len(features))]
    std_cols = [
        _standardised(f, stats[f"m_{f}"], stats[f"s_{f}"] or 0.0).alias(c) for f, c in zip(features, cols)
    ]
    points = df.select(*dict.fromkeys([key, *init_order]), *std_cols).checkpoint()

    positions = [math.floor(i * n / k) for i in range(k)]
    ranked = global_ranks(points.withColumn("_g", F.lit(0)), "_g", list(init_order))
    starts = {r["_rank"]: [r[c] for c in cols] for r in ranked.where(F.col("_rank").isin(positions)).collect()}
    centres = [starts[p] for p in positions]

    def assign(cs: list[list[float]]) -> tuple[Column, Column]:
        dists = [
            F.sqrt(sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)), F.lit(0.0)))
            for centre in cs
        ]
        best_seg = F.lit(0)
        best_dist = dists[0]
        for i in range(1, len(dists)):
            closer = dists[i] < best_dist
            best_seg = F.when(closer, F.lit(i)).otherwise(best_seg)
            best_dist = F.when(closer, dists[i]).otherwise(best_dist)
        return best_seg, best_dist

    members = None
    for _ in range(max_rounds):
        seg, _dist = assign(centres)
        means = points.withColumn("_seg", seg).groupBy("_seg").agg(
            *[F.avg(c).alias(c) for c in cols], F.sum(F.xxhash64(key).cast("decimal(38,0)")).alias("_members")
        ).collect()
        moved = [list(c) for c in centres]
        for row in means:
            moved[row["_seg"]] = [row[c] for c in cols]
        assigned = {row["_seg"]: row["_members"] for row in means}
        if assigned == members:
            break
        centres, members = moved, assigned
    seg, dist = assign(centres)
    return points.select(key, seg.cast("int").alias("segment"), dist.alias("distance"))
