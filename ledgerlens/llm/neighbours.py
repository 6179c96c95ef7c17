"""Approximate nearest neighbours with shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve,
on which near cells mostly get near keys. One curve separates some neighbours,
so several are laid, each with its own projection and shift. A curve is cut
into key ranges of equal size; a query is compared, in double precision and
with the original vectors, with its own range and the two beside it, and the
results of all curves merge.

The share of rows in such a window fixes the recall, at any table size. Vectors
without cluster structure need the wide windows that are the default; clustered
ones do with more ranges. Small tables have fewer ranges, so that every window
holds many times the vectors asked for, and the smallest are compared whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one range that a task compares at a time.
PART_ROWS = 20_000
#: Least entries of a range for each neighbour asked for.
LEAST_ENTRIES = 20


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (row of ``cells``, ``bits`` bits a coordinate) on the Hilbert curve.

    Reflections and exchanges of axes undo the curve's turns from the highest
    bit down; the Gray code of what is left, read bit by bit, is the place.
    """
    axes = [c.astype(np.int64) for c in cells.T]
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i, axis in enumerate(axes):
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] = np.where(turned, axes[0] ^ (bit - 1), axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    gray = np.zeros_like(axes[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        gray = np.where((axes[-1] & bit) != 0, gray ^ (bit - 1), gray)
    key = np.zeros_like(axes[0])
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ gray) >> b) & 1)
    return key


class Curves:
    """Projections, shifts and range bounds of all curves, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, curves: int, ranges: int, dims: int = 8, bits: int = 7, seed: int = 11):
        rng, size = np.random.default_rng(seed), sample.shape[1]
        self.bits, dims = bits, min(dims, size)
        self.axes = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :dims] for _ in range(curves)]
        self.scale = [np.maximum((sample @ a).std(axis=0), 1e-9) for a in self.axes]
        self.shift = [rng.random(dims) / 2 for _ in range(curves)]
        # bounds are keys that occur, each once: no range between others is empty, also where many vectors share a key
        places = np.arange(1, ranges) * len(sample) // ranges
        self.bounds = [np.unique(np.sort(self.keys(sample, c))[places]) for c in range(curves)]

    def keys(self, unit: np.ndarray, curve: int) -> np.ndarray:
        """Keys of unit vectors on one curve; the grid spans 3.5 deviations to either side."""
        place = (unit @ self.axes[curve] / self.scale[curve] + 3.25 + self.shift[curve]) / 7
        return hilbert_key(np.clip((place * (1 << self.bits)).astype(np.int64), 0, (1 << self.bits) - 1), self.bits)

    def ranges(self, unit: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.bounds[curve], self.keys(unit, curve), side="right")


def usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, v) with v as doubles, without vectors that are null, zero, or hold null or non-finite components."""
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v")).filter(
        F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    )


def nearest(
    vectors: DataFrame, wanted, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    curves: int = 12, ranges: int = 30, sample_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` nearest other rows by cosine of each row whose id meets ``wanted``, a function from column to condition.

    Columns: query_id, rank from 1, vec_id, score. Equal scores rank by smaller
    vec_id. Unusable vectors take no part, an empty table gives an empty
    result, and all vectors must have one length. Curves are fitted on at most
    ``sample_rows`` rows; every row is indexed.

    Equal vectors are one entry that lists its k + 1 smallest ids, which is all
    that any result can name, so a vector repeated many times makes no hot range.
    """
    rows = usable(vectors, vec_id, vector)
    by_vector = Window.partitionBy("v").orderBy("vec_id")
    entries = (
        rows.withColumn("r", F.row_number().over(by_vector)).filter(F.col("r") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("entry", F.col("ids")[0]).checkpoint()
    )
    schema = "query_id long, rank int, vec_id long, score double"
    sample = np.array([r.v for r in entries.orderBy(F.xxhash64("entry")).limit(sample_rows).select("v").collect()])
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], schema)
    size = entries.count()
    ranges = max(1, min(ranges, size // (LEAST_ENTRIES * k)))
    index = Curves(sample / np.linalg.norm(sample, axis=1, keepdims=True), curves, ranges)
    parts = max(1, -(-size // (ranges * PART_ROWS)))

    def dealt(spread: int, every_part: bool):
        def deal(batches):
            for rows in batches:
                v = np.stack(rows["v"].to_numpy())
                unit = v / np.linalg.norm(v, axis=1, keepdims=True)
                for curve in range(curves):
                    at = index.ranges(unit, curve)
                    for step in range(-spread, spread + 1):
                        inside = (at + step >= 0) & (at + step < ranges)
                        for part in range(parts) if every_part else [None]:
                            place = rows["entry"] % parts if part is None else part
                            yield rows.assign(curve=curve, range=at + step, part=place)[inside]
        return deal

    named = rows.filter(wanted(F.col("vec_id"))).withColumnRenamed("v", "qv").join(entries.select("v", "entry"), F.col("qv") == F.col("v"))
    named = named.select(F.col("vec_id").alias("query_id"), F.col("entry").alias("q"), "v").checkpoint()
    queries = named.groupBy("v").agg(F.first("q").alias("entry"))
    place = "curve int, range int, part int"
    stored = entries.select("v", "entry", "ids").mapInPandas(dealt(0, False), f"v array<double>, entry long, ids array<long>, {place}")
    asked = queries.select("v", "entry").mapInPandas(dealt(1, True), f"v array<double>, entry long, {place}")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            left = left.sort_values("entry", ignore_index=True)
            v = np.stack(left["v"].to_numpy())
            norms = np.sqrt((v * v).sum(axis=1))
            for at in range(0, len(right), 256):
                q = np.stack(right["v"].to_numpy()[at : at + 256])
                score = (q @ v.T) / norms / np.sqrt((q * q).sum(axis=1))[:, None]
                best = np.argsort(-score, axis=1, kind="stable")[:, : k + 1] if len(left) <= k + 1 else np.argpartition(-score, k, axis=1)[:, : k + 1]
                for i, row in enumerate(best):
                    for j in row:
                        found.append((right["entry"].iat[at + i], left["ids"].iat[j], score[i, j]))
        return pd.DataFrame(found, columns=["q", "ids", "score"])

    keys = ["curve", "range", "part"]
    hits = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(compare, "q long, ids array<long>, score double")
    hits = hits.groupBy("q", F.col("ids")[0].alias("e")).agg(F.first("ids").alias("ids"), F.max("score").alias("score"))
    order = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    hits = hits.select("q", "score", F.explode("ids").alias("id")).withColumn("r", F.row_number().over(order)).filter(F.col("r") <= k + 1)
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        named.select("query_id", "q").join(hits.select("q", F.col("id").alias("vec_id"), "score"), "q").filter("vec_id != query_id")
        .withColumn("rank", F.row_number().over(own)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
