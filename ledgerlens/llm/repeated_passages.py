"""Removing passages that occur more than once, by sorting sampled suffixes.

A byte goes when a string of 400 bytes that covers it also starts anywhere
else. Sorting every suffix of a corpus would move each text hundreds of times,
so suffixes are sampled: every 400-byte string names one anchor inside itself,
the place of its smallest 100-byte hash. Equal strings name the same place, so
all repeats meet at equal anchors, one for about 150 bytes of text.

1. Each anchor gives two hashes: of the bytes that follow it, and of its
   context, the stretch that all strings naming it cover. Contexts that occur
   again are repeats as a whole and need no text to be moved.
2. Where different contexts share an anchor, a repeat begins or ends inside
   them. One context of each kind is sent, range-partitioned by the bytes that
   follow its anchor; Spark samples the splitters, and suffixes with equal
   leading bytes stay in one range, so no match crosses a boundary.
3. Each range sorts the strings of its contexts and marks those that have an
   equal neighbour.

A line that many documents share gives its anchors a context in each of them.
The strings of such crowded anchors are dealt out by their own hashes instead,
so that no task holds all contexts of one anchor.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import slices
from ledgerlens.llm.hashing import mix, running_hash, span_hash, text_bytes
from ledgerlens.llm.near_dedup import stored

#: Bytes of an anchor, bits of the position in a packed minimum, context bytes sorted at a time.
GRAM, PLACE_BITS, SORT_BYTES = 100, 28, 1_500_000
#: Text bytes searched for anchors at a time; the arrays for them take about a hundred times as much.
WINDOW_BYTES = 500_000
#: Contexts from which on an anchor is crowded, crowded contexts cut into strings at a time, their strings compared at a time.
CROWD, CUT_CONTEXTS, PART_STRINGS = 500, 4_000, 100_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values in a row, from running minima within blocks of that width."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(values.dtype).max, values.dtype)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(texts: pa.Array, length: int, most: int = WINDOW_BYTES) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes: text index, first and last string start in the text, and both hashes.

    A single text of more than ``most`` bytes is searched a window of string starts at a time. A window's edge can
    cut a context in two; contexts of one anchor are compared string by string, so nothing is lost.
    """
    data, bounds = text_bytes(texts)
    if len(texts) > 1 or len(data) <= most:
        return window_anchors(data, bounds, length)
    found = []
    for at in range(0, len(data), most):
        part = data[at : at + most + length - 1]
        text, first, last, *hashes = window_anchors(part, np.array([0, len(part)]), length)
        found.append((text, first + at, last + at, *hashes))
    return tuple(map(np.concatenate, zip(*found)))


def window_anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The anchors of texts laid in a row, with ``bounds`` around each."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    sums = running_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hash(sums, at, at + GRAM)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    place = (sliding_minimum((grams & ~mask) | at.astype(np.uint64), length - GRAM + 1) & mask).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + length <= bounds[text + 1])
    if not len(inside):
        return (np.zeros(0, np.int64),) * 5
    text, place = text[inside], place[inside]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
    context = span_hash(sums, first, last + length) ^ (place[new] - first).astype(np.uint64)
    text = text[new]
    return text, first - bounds[text], last - bounds[text], grams[place[new]].view(np.int64), context.view(np.int64)


def with_equal(key: np.ndarray) -> np.ndarray:
    """Places of the values that occur more than once, ascending."""
    order = np.argsort(key, kind="stable")
    equal = np.zeros(len(order), bool)
    equal[1:] = key[order][1:] == key[order][:-1]
    equal[:-1] |= equal[1:]
    return np.sort(order[equal])


def context_strings(contexts: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    """All strings of ``length`` bytes in contexts (gram, context, bytes): hash, gram, context and start in it."""
    sizes = np.array([len(c[2]) for c in contexts])
    counts = sizes - length + 1
    context = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(context)) - (np.cumsum(counts) - counts)[context]
    at = (np.cumsum(sizes) - sizes)[context] + start
    key = span_hash(running_hash(np.frombuffer(b"".join(c[2] for c in contexts), np.uint8)), at, at + length)
    gram, name = (np.array([c[i] for c in contexts], np.int64)[context] for i in (0, 1))
    return key.view(np.int64), gram, name, start


def dealt_strings(contexts: list[tuple[int, int, bytes]], length: int, parts: int) -> pa.RecordBatch:
    """The strings of crowded contexts, packed by part; equal strings get into one part, whose number stands spread as ``gram``."""
    table = np.column_stack(context_strings(contexts, length))
    part = table[:, 0].view(np.uint64) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    table, (found, first) = table[order], np.unique(part[order], return_index=True)
    packed = [rows.tobytes() for rows in np.split(table, first[1:])]
    columns = [pa.array(mix(found + np.uint64(1)).view(np.int64)), pa.nulls(len(found), pa.int64()), pa.array(packed, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["gram", "context", "bytes"])


def runs(gram: np.ndarray, context: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Stretches of consecutive starts, listed by context; the rows of a context stand together, in order."""
    new = np.ones(len(start), bool)
    new[1:] = (context[1:] != context[:-1]) | (gram[1:] != gram[:-1])
    cut = new.copy()
    cut[1:] |= np.diff(start) != 1
    begin, new = np.flatnonzero(cut), np.flatnonzero(new)
    end = np.append(begin, len(start))[1:] - 1
    stretches = pa.StructArray.from_arrays([pa.array(start[begin]), pa.array(start[end])], names=["from", "to"])
    bounds = pa.array(np.searchsorted(begin, np.append(new, len(start))).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(gram[new]), pa.array(context[new]), pa.ListArray.from_arrays(bounds, stretches)], names=["gram", "context", "parts"])


def union(begin: np.ndarray, end: np.ndarray) -> tuple[list[int], list[int]]:
    """Where the maximal runs that the spans cover begin and end, in order."""
    order = np.argsort(begin)
    begin, upto = begin[order], np.maximum.accumulate(end[order])
    new = np.ones(len(begin), bool)
    new[1:] = begin[1:] > upto[:-1]
    return begin[new].tolist(), upto[np.append(new[1:], True)[: len(new)]].tolist()


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Repeated bytes of the documents (id, tie, text): id, tie and ``spans``, an array of (begin, end)."""

    def find(batches):
        for batch in batches:
            for part in slices(batch, WINDOW_BYTES):
                text, *columns = anchors(part["text"], length, WINDOW_BYTES)
                who = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(who), part["tie"].take(who), *map(pa.array, columns)], names=["id", "tie", "first", "last", "gram", "context"]
                )

    found = stored(docs.mapInArrow(find, "id long, tie long, first long, last long, gram long, context long"), "passage-anchors")
    kinds = found.groupBy("gram", "context").agg(F.count("*").alias("m"), F.min(F.struct("id", "tie", "first", "last")).alias("one"))
    kinds = kinds.checkpoint()
    mixed = kinds.groupBy(F.col("gram").alias("g")).agg(F.count("*").alias("k")).filter("k > 1").checkpoint()
    crowded = mixed.filter(F.col("k") > CROWD).agg(F.sum("k")).first()[0] or 0
    parts = 1 + crowded * length // PART_STRINGS
    sent = kinds.join(mixed, F.col("gram") == F.col("g")).groupBy(F.col("one.id").alias("i"), F.col("one.tie").alias("t")).agg(
        F.collect_list(F.struct("one.first", "one.last", "gram", "context", (F.col("k") > CROWD).alias("crowded"))).alias("wanted")
    )

    def send(batches):
        held = []
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"]):
                raw = memoryview(text.as_buffer())
                for at in range(0, len(wanted.values), CUT_CONTEXTS):
                    rows = []
                    for w in wanted.values.slice(at, CUT_CONTEXTS).to_pylist():
                        (held if w["crowded"] else rows).append((w["gram"], w["context"], bytes(raw[w["first"] : w["last"] + length])))
                        if len(held) == CUT_CONTEXTS:
                            yield dealt_strings(held, length, parts)
                            held = []
                    columns = list(zip(*rows)) or [()] * 3
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary())], names=["gram", "context", "bytes"]
                    )
        if held:
            yield dealt_strings(held, length, parts)

    # the hash of an anchor stands for the bytes that follow it: equal bytes, equal hash, one range
    contexts = docs.join(sent, F.col("id").eqNullSafe(F.col("i")) & (F.col("tie") == F.col("t"))).select("text", "wanted")
    contexts = contexts.mapInArrow(send, "gram long, context long, bytes binary").repartitionByRange("gram").sortWithinPartitions("gram")

    def compare(batches):
        held: list[tuple[int, int | None, bytes]] = []

        def result():
            whole, packed = [h for h in held if h[1] is not None], b"".join(h[2] for h in held if h[1] is None)
            if whole:
                key, *names = context_strings(whole, length)
                chosen = with_equal(key)
                yield runs(*(n[chosen] for n in names))
            if packed:
                table = np.frombuffer(packed, np.int64).reshape(-1, 4)
                names = table[with_equal(table[:, 0]), 1:].T
                yield runs(*names[:, np.lexsort(names[::-1])])

        size = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("gram", "context", "bytes"))):
                if size > SORT_BYTES and row[0] != held[-1][0]:
                    yield from result()
                    held.clear()
                    size = 0
                held.append(row)
                size += len(row[2])
        yield from result()

    partly = contexts.mapInArrow(compare, "gram long, context long, parts array<struct<from:long,to:long>>")
    partly = partly.groupBy("gram", "context").agg(F.flatten(F.collect_list("parts")).alias("parts"))
    marks = kinds.filter("m > 1").select("gram", "context", F.lit(None).cast("array<struct<from:long,to:long>>").alias("parts"))
    once = kinds.filter("m = 1").select("gram", "context")
    marks = marks.unionByName(partly.join(once, ["gram", "context"], "left_semi"))
    whole = F.array(F.struct(F.col("first").alias("begin"), (F.col("last") + length).alias("end")))
    part = F.transform("parts", lambda p: F.struct((F.col("first") + p["from"]).alias("begin"), (F.col("first") + p["to"] + length).alias("end")))
    return found.join(marks, ["gram", "context"]).groupBy("id", "tie").agg(F.flatten(F.collect_list(F.coalesce(part, whole))).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document (doc_id, text) without its repeated bytes: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Bytes are those of the UTF-8 text; ``kept`` is binary, since a repeat may
    end inside a character. Matches lie within one document each, may overlap,
    and are judged on the texts as given. Null counts as empty. Rows that repeat a
    document with its text are repeats of each other. A text of any length is searched in
    windows, so a task needs memory for a few copies of its longest text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("tie"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(docs, length).select(F.col("id").alias("i"), F.col("tie").alias("t"), "spans")

    def drop(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                raw, begins, ends = memoryview(text.as_buffer()), [], []
                if spans.is_valid:
                    begins, ends = union(*(spans.values.field(c).to_numpy() for c in ("begin", "end")))
                kept = b"".join(raw[a:b] for a, b in zip([0, *ends], [*begins, len(raw)]))
                rows.append((len(raw), len(raw) - len(kept), len(begins), hashlib.sha256(kept).hexdigest(), kept))
            sizes, gone, n, digest, kept = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, pa.int64()) for c in (sizes, gone, n)), pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    joined = docs.join(spans, F.col("id").eqNullSafe(F.col("i")) & (F.col("tie") == F.col("t")), "left").select("id", "text", "spans")
    return joined.mapInArrow(drop, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
