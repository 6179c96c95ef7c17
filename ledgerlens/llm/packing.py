"""Packing documents into full sequences whose mixture follows the sources.

Every source is a queue of token ids. A sequence takes from each queue its
quota, the queue's share of all tokens; the fraction of a token that a quota
leaves over is a deficit that the next sequence pays back, across all
partitions. With known queue sizes, these deficit round-robin turns have a
closed form: the first k queues together have given floor(j * length * share)
tokens before sequence j. So each document is cut where it lies, from its
place in its queue alone, and no tokens move between machines.

Sources too small for a quota of their own share a queue, in which all of them
advance together: documents stand in it by their relative place in their source.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import encoder, slices
from ledgerlens.session import run_folder

#: Stretches of a common queue that are ordered each for itself.
STRETCHES = 4_096
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, special_as_text: bool = False) -> DataFrame:
    """The ids of each whole text and ``end_id``, as bytes, written once.

    Rows: doc_id, source, shard, earlier (ids of the same source before it in its shard), n, ids.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, given_by = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for part in slices(batch):
                counts, ids = encoder(tokenizer, special_as_text).encode(part["text"])
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts, earlier = counts + 1, []
                for source, n in zip(part["source"].to_pylist(), counts.tolist()):
                    earlier.append(given_by[source])
                    given_by[source] += n
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts) * 4]).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["source"], pa.array(np.full(len(counts), shard, np.int32)), pa.array(earlier, pa.int64()), pa.array(counts), packed],
                    names=["doc_id", "source", "shard", "earlier", "n", "ids"],
                )

    schema, path = "doc_id long, source string, shard int, earlier long, n long, ids binary", run_folder(docs.sparkSession, "packing")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    rows.mapInArrow(encoded, schema).write.parquet(f"{path}/ids", compression="zstd")
    return docs.sparkSession.read.schema(schema).parquet(f"{path}/ids")


def queue_shares(sizes: DataFrame, length: int) -> DataFrame:
    """Each source's queue: (source, tokens, low, high, total), from rows (source, tokens).

    ``low`` and ``high`` bound the queue among all tokens, laid queue after
    queue. Sources too small to give every sequence two tokens wait in one
    common queue with the smallest of the others.
    """
    every, order = Window.partitionBy(), Window.orderBy(F.desc("tokens"), F.col("source").asc_nulls_last())
    sizes = sizes.withColumn("total", F.sum("tokens").over(every))
    large = (F.col("tokens") * length >= 2 * F.col("total")).cast("int")
    queue = F.greatest(F.lit(1), F.sum(large).over(order))
    placed = sizes.withColumn("queue", queue).withColumn("first", F.sum("tokens").over(order) - F.col("tokens"))
    own = Window.partitionBy("queue")
    low, high = F.min("first").over(own), F.max(F.col("first") + F.col("tokens")).over(own)
    return placed.select("source", "tokens", low.alias("low"), high.alias("high"), "total")


def in_common_queues(rows: DataFrame) -> DataFrame:
    """Rows of sources that share a queue, with ``first`` turned from the place in the source to that in the queue.

    A document's relative place is the share of its source's tokens before it,
    plus a part of its own share that depends on the source, so that sources of
    one or few documents are spread over the queue as well.
    """
    shift = F.pmod(F.xxhash64("source"), F.lit(1_000_003)) / 1_000_003
    rows = rows.withColumn("place", (F.col("first") + shift * F.col("n")) / F.col("tokens"))
    rows = rows.withColumn("stretch", F.floor(F.col("place") * STRETCHES))
    sizes = rows.groupBy("low", "stretch").agg(F.sum("n").alias("size"))
    begin = F.sum("size").over(Window.partitionBy("low").orderBy("stretch")) - F.col("size")
    begins = sizes.select(F.col("low").alias("l"), F.col("stretch").alias("st"), begin.alias("begin"))
    order = Window.partitionBy("low", "stretch").orderBy("place", "source", "first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("upto", F.sum("n").over(order)).join(begins, (F.col("low") == F.col("l")) & (F.col("stretch") == F.col("st")))
    return rows.withColumn("first", F.col("begin") + F.col("upto") - F.col("n"))


def given(j: np.ndarray, upto: int, total: int, length: int) -> np.ndarray:
    """Tokens that the queues before the running total ``upto`` have given before sequence ``j``."""
    return np.where(j * length >= total, upto, np.minimum(np.floor(j * length * (upto / total)), upto)).astype(np.int64)


def cut(first: int, n: int, low: int, high: int, total: int, length: int) -> tuple[np.ndarray, ...]:
    """Pieces (sequence, offset, size) of the ``n`` ids that begin at place ``first`` of the queue from ``low`` to ``high``."""
    rate = length * (high - low) / total
    j = np.arange(max(0, int(first / rate) - 2), min(-(-total // length), int((first + n) / rate) + 3) + 1)
    below = given(j, low, total, length)
    taken = given(j, high, total, length) - below
    lo, hi = np.maximum(taken[:-1], first), np.minimum(taken[1:], first + n)
    some = hi > lo
    return j[:-1][some], (np.diff(below) + lo - taken[:-1])[some], (hi - lo)[some]


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 1024, special_as_text: bool = False) -> DataFrame:
    """Pack all documents (doc_id, text, source) into sequences of ``length`` ids, one row per piece.

    Columns: doc_id, start (its document's ids before the piece), length,
    ids_crc32, doc_tokens, sequence_id, offset. Only the last sequence can be
    shorter than ``length``. A null text is empty and gives its end id alone; a
    null source is a source; repeated rows are packed each for itself. With
    ``special_as_text``, texts that spell out special tokens don't get their ids.
    """
    spark = docs.sparkSession
    rows = encode_documents(docs, tokenizer, end_id, special_as_text)
    sums = rows.groupBy("source", "shard").agg(F.sum("n").alias("tokens")).checkpoint()
    queues = queue_shares(sums.groupBy("source").agg(F.sum("tokens").alias("tokens")), length).withColumnsRenamed({"source": "s", "tokens": "all"})
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("shard")) - F.col("tokens")
    plan = sums.join(queues, F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("shard").alias("sh"), before.alias("shard_start"), F.col("all").alias("tokens"), "low", "high", "total"
    )
    # written, so that Spark knows its size: a small plan is sent to every task, a large one is joined by shuffling
    path = run_folder(spark, "packing-plan")
    plan.write.parquet(f"{path}/plan")
    plan = spark.read.schema(plan.schema).parquet(f"{path}/plan")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[] for _ in range(7)]
            raw = batch["ids"]
            for i, (doc, n, first, low, high, total) in enumerate(zip(*(batch[c].to_pylist() for c in ("doc_id", "n", "first", "low", "high", "total")))):
                sequence, offset, size = cut(first, n, low, high, total, length)
                ids, start = memoryview(raw[i].as_buffer()), np.cumsum(size) - size
                sums = [zlib.crc32(ids[4 * a : 4 * (a + b)]) for a, b in zip(start.tolist(), size.tolist())]
                k = len(sums)
                for column, values in zip(columns, ([doc] * k, start, size, sums, [n] * k, sequence, offset)):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])

    def placed(plan: DataFrame) -> DataFrame:
        found = rows.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("sh")))
        return found.select("doc_id", "source", "n", (F.col("earlier") + F.col("shard_start")).alias("first"), "tokens", "low", "high", "total", "ids")

    columns, common = ["doc_id", "n", "first", "low", "high", "total", "ids"], plan.filter("high - low > tokens")
    queued = placed(plan.filter("high - low = tokens")).select(*columns)
    if not common.isEmpty():
        queued = queued.unionByName(in_common_queues(placed(common)).select(*columns))
    return queued.mapInArrow(pieces, PIECES)
