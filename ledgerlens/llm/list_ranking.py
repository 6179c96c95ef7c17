"""Places and running totals along a linked list that is spread over a cluster.

Every element knows its successor only. A round deals the elements into parts
and joins each chain that lies inside one part into its first element, which
takes over the chain's totals and its last successor. The first round deals by
the elements' own order, which keeps near elements together. Later rounds let
half of the elements, drawn by hash, meet their successors, so at least a
quarter of the list goes each time. The short rest is walked in one task, and then
the joined elements get their totals back, round by round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.near_dedup import stored

#: Elements of one part, about, and elements that a single task walks at the end.
PART_ROWS, LAST_ROWS = 500_000, 20_000


def parts_for(rows: DataFrame, size: int, part_rows: int = PART_ROWS) -> int:
    """Number of parts for ``size`` rows: the session's shuffle partitions, or more where parts would grow too large."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // part_rows))


def successors(key: np.ndarray, step: np.ndarray, to_key: np.ndarray, to_step: np.ndarray) -> np.ndarray:
    """For each element (key, step), the place of its successor in the same arrays, or -1."""
    keys, steps = np.concatenate([key, to_key]), np.concatenate([step, to_step])
    order = np.lexsort((steps, keys))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(steps[order]) != 0)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    place = np.full(len(order), -1)
    place[number[: len(key)]] = np.arange(len(key))
    return place[number[len(key) :]]


def join_chains(columns: dict[str, np.ndarray], last: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the chains of one part: for each element its chain's first element, that chain's end, and the totals before it."""
    after = successors(*(columns[c] for c in ("key", "step", "to_key", "to_step")))
    after[last] = -1
    at = np.arange(len(after))
    first = at.copy()
    first[after[after >= 0]] = at[after >= 0]
    before = np.where((first != at)[:, None], totals[first], 0)
    while True:  # each turn doubles how far back an element looks
        further = first[first]
        if (further == first).all():
            break
        before, first = before + before[first], further
    end = np.empty(len(at), np.int64)
    end[first[after < 0]] = at[after < 0]
    return first, end, before


def rank_list(elements: DataFrame, totals: list[str]) -> DataFrame:
    """(key, step, and ``totals``): the sums of ``totals`` over all elements before each one.

    ``elements`` has the columns key, step, to_key, to_step and the long columns
    ``totals``. (key, step) names an element and (to_key, to_step) its successor,
    which is null for the last. All elements must form one list. An empty table gives an empty result.
    """
    places = ["key", "step", "to_key", "to_step"]
    schema = ", ".join(f"{c} long" for c in [*places, *totals]) + ", joined boolean"

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if not table:
            return
        last = ~table["to_key"].is_valid().to_numpy()
        columns = {c: table[c].fill_null(0).to_numpy() for c in places}
        own = np.column_stack([table[t].to_numpy() for t in totals])
        first, end, before = join_chains(columns, last, own)
        stays = first == np.arange(len(first))
        # an element that stays takes its chain's totals; one that is joined names the element that has it, and what lies between
        to = [np.where(stays, columns[f"to_{c}"][end[first]], columns[c][first]) for c in ("key", "step")]
        sums = np.where(stays[:, None], (before + own)[end[first]], before)
        final = stays & last[end[first]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns["key"]), pa.array(columns["step"]), *(pa.array(t, mask=final) for t in to), *map(pa.array, sums.T.copy()), pa.array(~stays)],
            names=[*places, *totals, "joined"],
        )

    size, turn, rounds = elements.count(), 0, []
    if not size:
        return elements.select("key", "step", *totals)
    while True:
        if size <= LAST_ROWS:
            dealt = elements.repartition(1)
        elif not turn:
            dealt = elements.repartitionByRange(parts_for(elements, size), "key", "step")
        else:
            meets = (F.pmod(F.xxhash64("key", "step", F.lit(turn)), F.lit(2)) == 0) & F.col("to_key").isNotNull()
            at = F.xxhash64(F.when(meets, F.col("to_key")).otherwise(F.col("key")), F.when(meets, F.col("to_step")).otherwise(F.col("step")))
            dealt = elements.repartition(parts_for(elements, size), at)
        result = stored(dealt.select(*places, *totals).mapInArrow(joined, schema), "list-ranking")
        rounds.append(result.filter("joined"))
        elements = result.filter("not joined")
        if size <= LAST_ROWS:
            break
        size, turn = elements.count(), turn + 1
    known = elements.select("key", "step", *(F.lit(0).cast("long").alias(t) for t in totals))
    for gone in reversed(rounds):
        base = known.toDF("k", "s", *(f"before_{t}" for t in totals))
        found = gone.join(base, (F.col("to_key") == F.col("k")) & (F.col("to_step") == F.col("s")))
        known = known.union(found.select("key", "step", *(F.col(t) + F.col(f"before_{t}") for t in totals))).checkpoint()
    return known
