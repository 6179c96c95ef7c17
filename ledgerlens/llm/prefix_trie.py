"""A trie of conversation beginnings, to see what sharing prompts would save.

Conversations that begin with the same turns can share the computation for them.
Each distinct sequence of first turns is a node; its members are the
conversations that begin with it. Figures of whole subtrees come from an Euler
tour: a walk around the tree that enters and leaves every node once. Each node
gives an enter and an exit arc, the arcs form one linked list, and the figures of
a subtree are the difference of two running totals along it.

Nodes are named by hashes of their turns, and by their smallest member and
depth. One sorted sweep puts every node before its children and the
conversations that end there, so that a node with any number of either is spread
over as many tasks as it needs. Only what lies at the edges of the parts, a row or two each,
passes through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import BASE
from ledgerlens.llm.list_ranking import parts_for, rank_list
from ledgerlens.llm.near_dedup import stored

#: What a row of the sweep stands for, in the order in which they follow each other.
NODE, CHILD, END = 0, 1, 2


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` sorted over all partitions and written once, so that every later pass finds them in the same partitions."""
    rows = rows.checkpoint()
    return rows.repartitionByRange(parts_for(rows, rows.count()), *keys).sortWithinPartitions(*keys).checkpoint()


def by_partition(rows: DataFrame, see: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """The results of ``see`` for each partition that has rows, given its number and rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield from see(TaskContext.get().partitionId(), pa.Table.from_batches(batches)).to_batches()

    return rows.mapInArrow(run, schema)


def prefix_sums(table: pa.Table, carried: tuple[int, int, int]) -> tuple[np.ndarray, ...]:
    """Depth and both prefix hashes of each turn; ``carried`` are those of the first conversation's earlier turns."""
    conv, at = table["conv_id"].to_numpy(), np.arange(len(table))
    new = np.ones(len(conv), bool)
    new[1:] = conv[1:] != conv[:-1]
    start = np.maximum.accumulate(np.where(new, at, 0))
    power = np.full(len(conv), BASE)
    power[0] = 1
    power, opening, out = np.cumprod(power)[at - start], conv == conv[0], []
    ahead = np.uint64(pow(int(BASE), carried[0], 1 << 64))
    for name, earlier in zip(("a", "b"), carried[1:]):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[name].to_numpy().view(np.uint64) * power)])
        sums = sums[1:] - sums[start]
        out.append(np.where(opening, sums * ahead + np.uint64(earlier), sums))
    return at - start + 1 + np.where(opening, carried[0], 0), *out


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, chars, last) of each turn: hashes of all turns up to it, and up to the one before."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.char_length(text).cast("long").alias("chars"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
    )
    rows = in_order(rows.filter("conv_id is not null"), "conv_id", "turn", "role", "a").select("conv_id", "a", "b", "chars")

    def edges(part: int, table: pa.Table) -> pa.Table:
        conv = table["conv_id"].to_numpy()
        depth, a, b = (x[-1:] for x in prefix_sums(table, (0, 0, 0)))
        return pa.table({"part": [part], "first": conv[:1], "last": conv[-1:], "n": depth, "a": a.view(np.int64), "b": b.view(np.int64)})

    carried, following, before, held = {}, {}, None, (0, 0, 0)
    for e in sorted(by_partition(rows, edges, "part long, first long, last long, n long, a long, b long").collect()):
        carried[e.part] = held if before and before.last == e.first else (0, 0, 0)
        if before:
            following[before.part] = e.first
        n, *sums = carried[e.part] if e.first == e.last else (0, 0, 0)
        ahead = pow(int(BASE), n, 1 << 64)
        held, before = (n + e.n, *((old + new * ahead) % (1 << 64) for old, new in zip(sums, (e.a, e.b)))), e

    def named(part: int, table: pa.Table) -> pa.Table:
        conv, (depth, a, b) = table["conv_id"].to_numpy(), prefix_sums(table, carried[part])
        # the name of the prefix before is this one without its last turn
        power = powers_of(depth - 1)
        up = [x - table[c].to_numpy().view(np.uint64) * power for c, x in (("a", a), ("b", b))]
        last = np.append(conv[1:] != conv[:-1], following.get(part) != conv[-1])
        columns = {"a": a, "b": b, "up_a": up[0], "up_b": up[1]}
        return pa.table({"conv_id": conv, "depth": depth, **{c: x.view(np.int64) for c, x in columns.items()}, "chars": table["chars"], "last": last})

    return by_partition(rows, named, "conv_id long, depth long, a long, b long, up_a long, up_b long, chars long, last boolean")


def powers_of(exponents: np.ndarray) -> np.ndarray:
    """BASE to each power, modulo 2**64."""
    out, square, left = np.ones(len(exponents), np.uint64), BASE, exponents.copy()
    while left.any():
        out[(left & 1) == 1] *= square
        left, square = left >> 1, np.uint64(pow(int(square), 2, 1 << 64))
    return out


def tour_arcs(rows: DataFrame) -> DataFrame:
    """The arcs of the Euler tour, and for every node its parent and the digest of the conversations that end there.

    ``rows`` (a, b, kind, conv_id, depth, n, chars) hold each node under its own
    name, and under the same name its children and ends. An arc's step is twice its node's depth, plus one when it leaves the node.
    """
    rows = in_order(rows, "a", "b", "kind", "conv_id")
    columns = ["a", "b", "kind", "conv_id", "depth"]

    def edges(part: int, table: pa.Table) -> pa.Table:
        nodes = np.flatnonzero(table["kind"].to_numpy() == NODE)[-1:]
        one, owner = table.slice(0, 1), table.take(pa.array(nodes))
        held = {f"own_{c}": owner[c] if len(nodes) else pa.nulls(1, pa.int64()) for c in ("conv_id", "depth")}
        return pa.table({"part": [part], **{c: one[c] for c in columns}, **held})

    ends = "part long, a long, b long, kind long, conv_id long, depth long, own_conv_id long, own_depth long"
    owners, following, before, owner = {}, {}, None, (0, 0)
    for e in sorted(by_partition(rows, edges, ends).collect(), key=lambda e: e.part):
        owners[e.part] = owner
        if before is not None:
            following[before] = (e.a, e.b, e.kind, e.conv_id)
        before, owner = e.part, (e.own_conv_id, e.own_depth) if e.own_conv_id is not None else owner

    def swept(part: int, table: pa.Table) -> pa.Table:
        a, b, kind, conv, depth, n, chars = (table[c].fill_null(0).to_numpy() for c in [*columns, "n", "chars"])
        at, then = np.arange(len(a)), following.get(part, (0, 0, NODE, 0))
        last_node = np.maximum.accumulate(np.where(kind == NODE, at, -1))
        own = [np.where(last_node >= 0, x[last_node], held) for x, held in zip((conv, depth), owners[part])]
        next_a, next_b, next_kind, next_conv = (np.append(x[1:], t) for x, t in zip((a, b, kind, conv), then))
        beside = (next_a == a) & (next_b == b)
        more = beside & (next_kind == CHILD)
        enter, leave = kind == NODE, kind == CHILD
        leaf = enter & ~more
        to_conv = np.where(more | leaf, np.where(more, next_conv, conv), own[0])
        to_step = np.where(enter, np.where(more, 2 * depth + 2, 2 * depth + 1), np.where(more, 2 * depth, 2 * own[1] + 1))
        arcs = np.flatnonzero(enter | leave)
        out = {
            "key": conv, "step": 2 * depth + leave, "to_key": to_conv, "to_step": to_step,
            "leaves": leaf.astype(np.int64), "saved": np.where(enter, (n - 1) * chars, 0),
        }
        made = [pa.table({c: x[arcs] for c, x in out.items()} | {"parent": pa.array(own[0][arcs], mask=enter[arcs])})]
        root = np.flatnonzero(enter & (depth == 0))
        made.append(pa.table({"key": conv[root], "step": np.ones(len(root), np.int64), "leaves": np.zeros(len(root), np.int64), "saved": np.zeros(len(root), np.int64)}))
        stop = np.flatnonzero(kind == END)
        if len(stop):
            new = np.flatnonzero(np.append(True, np.diff(last_node[stop]) != 0))
            groups, owned = np.split(conv[stop], new[1:]), stop[new]
            texts = [",".join(map(str, g.tolist())) for g in groups]
            # a list that reaches over the part's edge is digested later, together with the rest of it
            open_end = np.zeros(len(texts), bool)
            open_end[0] = last_node[owned[0]] < 0
            open_end[-1] |= stop[-1] == at[-1] and bool(beside[-1])
            made.append(pa.table({
                "key": own[0][owned], "step": 2 * own[1][owned], "part": np.full(len(texts), part),
                "ends": [t if o else None for t, o in zip(texts, open_end)],
                "digest": [None if o else hashlib.sha256(t.encode()).hexdigest() for t, o in zip(texts, open_end)],
            }))
        kinds = [(c, pa.int64()) for c in ("key", "step", "to_key", "to_step", "leaves", "saved", "parent", "part")] + [("ends", pa.string()), ("digest", pa.string())]
        whole = pa.concat_tables([t.select([c for c, _ in kinds if c in t.column_names]) for t in made], promote_options="permissive")
        return pa.table({c: whole[c].cast(k) if c in whole.column_names else pa.nulls(len(whole), k) for c, k in kinds})

    schema = "key long, step long, to_key long, to_step long, leaves long, saved long, parent long, part long, ends string, digest string"
    return stored(by_partition(rows, swept, schema), "trie-arcs")


def joined_digests(ends: DataFrame) -> DataFrame:
    """(key, step, digest) of the lists whose pieces (key, step, part, ends) lie in several parts; one piece is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        result = lambda: pa.RecordBatch.from_pydict({"key": [name[0]], "step": [name[1]], "digest": [state.hexdigest()]})
        for batch in batches:
            for key, step, text in zip(*(batch[c] for c in ("key", "step", "ends"))):
                here = (key.as_py(), step.as_py())
                if here != name:
                    if name:
                        yield result()
                    name, state = here, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(text.as_buffer())
        if name:
            yield result()

    pieces = ends.repartition("key", "step").sortWithinPartitions("key", "step", "part").select("key", "step", "ends")
    return pieces.mapInArrow(run, "key long, step long, digest string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), one row each.

    A node is a distinct sequence of first turns; the root, at depth 0, has
    none. Columns: conv_id (the node's smallest member), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (childless nodes in its
    subtree), saved_tokens (over its subtree, the code points of each node's last
    text times its members but one), ends_sha256 (digest of the ids of the
    conversations that end there, ascending, joined by commas), and tour_enter
    and tour_exit: a node lies in another's subtree when its places lie between the other's.

    Turns go by ``turn``, null first, then role and text hash. A null role or text
    is empty. Turns without a conv_id are left out. ``conversations`` may name further
    conv_ids, which have no turns. Without any conversation there is no node.
    """
    found = prefixes(turns).checkpoint()
    ids = found.filter("last").select("conv_id", "a", "b")
    if conversations is not None:
        more = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        zero = F.lit(0).cast("long")
        ids = ids.union(more.join(ids, "conv_id", "left_anti").select("conv_id", zero, zero))
    ids = ids.checkpoint()
    nodes = found.groupBy("a", "b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("chars").alias("chars"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b")
    )
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).filter("n > 0")
    nodes = nodes.unionByName(root.selectExpr("0L a", "0L b", "0L depth", "conv_id", "n", "0L chars", "0L up_a", "0L up_b")).checkpoint()
    row = lambda rows, kind, a, b, *rest: rows.select(F.col(a).alias("a"), F.col(b).alias("b"), F.lit(kind).cast("long").alias("kind"), "conv_id", *rest)
    missing = [F.lit(None).cast("long").alias(c) for c in ("depth", "n", "chars")]
    arcs = tour_arcs(
        row(nodes, NODE, "a", "b", "depth", "n", "chars")
        .unionByName(row(nodes.filter("depth > 0"), CHILD, "up_a", "up_b", "depth", *missing[1:]))
        .unionByName(row(ids, END, "a", "b", *missing))
    )
    tour = arcs.filter("leaves is not null")
    ranked = rank_list(tour.select("key", "step", "to_key", "to_step", F.lit(1).cast("long").alias("place"), "leaves", "saved"), ["place", "leaves", "saved"])
    # everything about a node meets under its smallest member and depth; each figure stands in one of the rows
    figures = ["place", "leaves", "saved", "parent", "n", "children", "digest"]
    depth, nothing = F.floor(F.col("step") / 2), {c: F.lit(None) for c in figures}
    fact = lambda rows, **given: rows.select("conv_id", "depth", "leaving", *((nothing | given)[c].cast("string" if c == "digest" else "long").alias(c) for c in figures))
    under = lambda rows: rows.withColumnRenamed("key", "conv_id").withColumn("depth", depth).withColumn("leaving", F.col("step") % 2 == 1)
    own = lambda *names: {c: F.col(c) for c in names}
    children = tour.filter("parent is not null").groupBy(F.col("parent").alias("conv_id"), (depth - 1).alias("depth")).agg(F.count("*").alias("children"))
    digests = arcs.filter("digest is not null").select("key", "step", "digest").union(joined_digests(arcs.filter("ends is not null")))
    facts = [
        fact(under(ranked), **own("place", "leaves", "saved")), fact(under(tour.filter("parent is not null")), **own("parent")),
        fact(nodes.withColumn("leaving", F.lit(False)), **own("n")), fact(children.withColumn("leaving", F.lit(False)), **own("children")),
        fact(under(digests), **own("digest")),
    ]
    together = facts[0]
    for f in facts[1:]:
        together = together.union(f)
    entered, left = ({c: F.max(F.when(F.col("leaving") == side, F.col(c))) for c in ("place", "leaves", "saved")} for side in (False, True))
    return together.groupBy("conv_id", "depth").agg(
        F.max("parent").alias("parent_conv_id"), F.max("n").alias("n_convs"), F.coalesce(F.max("children"), F.lit(0)).alias("n_children"),
        (left["leaves"] - entered["leaves"]).alias("n_leaves"), (left["saved"] - entered["saved"]).alias("saved_tokens"),
        F.coalesce(F.max("digest"), F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        entered["place"].alias("tour_enter"), left["place"].alias("tour_exit"),
    )
