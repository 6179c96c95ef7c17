"""Hard negatives for contrastive training, scored with packed integer products.

For an anchor and one of its positives, a hard negative is a row of another
label whose inner product with the anchor comes near the positive's. Vectors
are turned into integers, so scores are exact and ties are real ties.

Products are packed as in Kronecker's substitution: several candidates'
components, shifted to be non-negative, lie in separate bit fields of one wide
integer. One multiplication by the anchor's component then serves all of them,
and after summing over the components every field holds one exact score. The
wide integers stay below 2**53, where matrix products of doubles are exact.

Candidates are dealt into parts and anchors into groups. Every part meets every
group once, in a task whose size does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of an integer that doubles hold exactly; candidates of a part, anchors of a group, and anchors scored at a time.
EXACT_BITS, PART_ROWS, GROUP_ANCHORS, TOGETHER = 53, 16_384, 2_048, 128


class PackedCandidates:
    """Integer vectors (rows of ``vectors``, components within ``bound``), packed for exact inner products."""

    def __init__(self, vectors: np.ndarray, bound: int):
        self.rows, self.size = vectors.shape
        self.bound, self.sums = bound, vectors.sum(axis=1)
        largest = max(1, self.size * (2 * bound) ** 2)
        if largest.bit_length() > 62:
            raise ValueError("inner products of these vectors do not fit in 64 bits")
        self.width = largest.bit_length()
        self.fields = max(1, EXACT_BITS // self.width)
        # an anchor's components too large for one exact product are multiplied digit by digit
        self.digit = max(1, min(self.width, EXACT_BITS - (self.size * 2 * bound).bit_length()))
        shifted = np.zeros((-(-self.rows // self.fields) * self.fields, self.size), np.int64)
        shifted[: self.rows] = vectors + bound
        places = np.int64(1) << (self.width * np.arange(self.fields, dtype=np.int64))
        self.words = (shifted.reshape(-1, self.fields, self.size) * places[:, None]).sum(axis=1).astype(np.float64).T

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner products of all anchors (rows) and candidates (columns)."""
        left, fields = anchors + self.bound, np.zeros((len(anchors), self.rows), np.int64)
        for low in range(0, max(1, (2 * self.bound).bit_length()), self.digit):
            digits = (left >> low) & ((1 << self.digit) - 1)
            products = (digits.astype(np.float64) @ self.words).astype(np.int64)
            if self.fields == 1:
                fields += products << low
                continue
            for field in range(self.fields):
                own = fields[:, field :: self.fields]
                own += ((products >> (self.width * field)) & ((1 << self.width) - 1))[:, : own.shape[1]] << low
        shift = self.bound * (anchors.sum(axis=1)[:, None] + self.sums[None, :] + self.size * self.bound)
        return fields - shift


def _matrix(table: pa.Table) -> np.ndarray:
    column = table["v"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(table), -1)


def _table(names: list[str], found: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def integer_vectors(rows: DataFrame, scale: float, vec_id: str, vector: str, label: str) -> DataFrame:
    """(vec_id, label, v): each component times ``scale``, rounded down. Rows without a label or a finite vector are left out.

    Of rows that repeat an id, the one with the smallest label, then vector, counts.
    """
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    finite = F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < float("inf")) & ~F.isnan(c))
    usable = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), x.alias("x")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & (F.size("x") > 0) & finite
    )
    v = F.transform("x", lambda c: F.floor(F.lit(float(scale)) * c))
    return usable.groupBy("vec_id").agg(F.min(F.struct("label", v.alias("v"))).alias("r")).select("vec_id", "r.label", "r.v")


def hard_negatives(
    rows: DataFrame, wanted: Callable[[Column], Column], positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90),
    scale: float = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Hard negatives of every row whose id meets ``wanted``, for each of its best ``positives``.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. A positive is one of the anchor's highest-scoring other rows
    of its label. Its negatives are the highest-scoring rows of other labels
    that reach the first, and do not pass the second, percentage in ``band`` of the
    positive's score. Equal scores rank by smaller id. All vectors must have
    one length. Anchors without a positive, or positives without such rows, give
    nothing; neither does an empty table. Other columns are ignored.
    """
    vectors = integer_vectors(rows, scale, vec_id, vector, label).checkpoint()
    is_anchor = wanted(F.col("vec_id"))
    size, anchors, bound = vectors.select(
        F.count("*"), F.count_if(is_anchor), F.max(F.greatest(F.abs(F.array_max("v")), F.abs(F.array_min("v"))))
    ).first()
    parts, groups, bound = max(1, -(-size // PART_ROWS)), max(1, -(-anchors // GROUP_ANCHORS)), int(bound or 0)
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    keys = ["part", "team"]
    candidates = vectors.select("*", dealt("vec_id", parts).alias("part"), every(groups).alias("team")).groupBy(*keys)
    chosen = vectors.filter(is_anchor).toDF("anchor", "label", "v")

    def best_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        """Each anchor's best rows of its label in one part."""
        found = []
        if len(left) and len(right):
            left = left.sort_by("vec_id")
            ids, labels, v = left["vec_id"].to_numpy(), left["label"].to_numpy(), _matrix(left)
            names, of, q = right["anchor"].to_numpy(), right["label"].to_numpy(), _matrix(right)
            for kind in np.intersect1d(labels, of):
                own, asking = np.flatnonzero(labels == kind), np.flatnonzero(of == kind)
                packed = PackedCandidates(v[own], bound)
                for at in range(0, len(asking), TOGETHER):
                    some = asking[at : at + TOGETHER]
                    for anchor, score in zip(names[some], packed.scores(q[some])):
                        # the candidates stand by id, so a stable order keeps ties right
                        best = np.argsort(-score, kind="stable")[: positives + 1]
                        best = best[ids[own[best]] != anchor][:positives]
                        found.append((np.full(len(best), anchor), ids[own[best]], score[best]))
        return _table(["anchor_id", "id", "score"], found)

    asked = chosen.select("*", every(parts).alias("part"), dealt("anchor", groups).alias("team")).groupBy(*keys)
    near = candidates.cogroup(asked).applyInArrow(best_positives, "anchor_id long, id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = near.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list("id").alias("ids"), F.collect_list("score").alias("scores")).checkpoint()

    def best_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        """For each anchor and positive, the best rows of other labels within the band in one part."""
        found = []
        if len(left) and len(right):
            left = left.sort_by("vec_id")
            ids, labels, packed = left["vec_id"].to_numpy(), left["label"].to_numpy(), PackedCandidates(_matrix(left), bound)
            q, wants = _matrix(right), right.select(["anchor", "label", "ids", "scores"]).to_pylist()
            for at in range(0, len(q), TOGETHER):
                for want, score in zip(wants[at : at + TOGETHER], packed.scores(q[at : at + TOGETHER])):
                    reach = [(-(-band[0] * s // 100), band[1] * s // 100) for s in want["scores"]]
                    able = (labels != want["label"]) & (score >= min(r[0] for r in reach)) & (score <= max(r[1] for r in reach))
                    able = np.flatnonzero(able)
                    able = able[np.argsort(-score[able], kind="stable")]
                    falling = -score[able]
                    for positive, own, (low, high) in zip(want["ids"], want["scores"], reach):
                        begin, end = np.searchsorted(falling, -high), np.searchsorted(falling, -low, side="right")
                        best = able[begin : min(end, begin + negatives)]
                        same = lambda x: np.full(len(best), x)
                        found.append((same(want["anchor"]), same(positive), ids[best], same(own), score[best]))
        return _table(["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], found)

    asked = chosen.join(near, F.col("anchor") == F.col("anchor_id")).drop("anchor_id")
    asked = asked.select("*", every(parts).alias("part"), dealt("anchor", groups).alias("team")).groupBy(*keys)
    hits = candidates.cogroup(asked).applyInArrow(
        best_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
