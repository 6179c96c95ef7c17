"""Token ids of a corpus in ORC files, in ascending order of document id.

ORC keeps integers run-length encoded in stripes with row indexes. Bloom
filters on the document id let a reader skip the stripes without a document,
and stripes are read in parallel. Each row also names its shard and its place
there, so the position of every document in the whole id stream follows from
one small sum per shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import encoder, ragged, slices


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, special_as_text: bool = False) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write its ids, then ``end_id``, to new ORC files.

    Rows (doc_id, shard, place, ids) ascend by doc_id across the files; null ids come
    first and rows that share an id are ordered by their text's hash. A null
    text has the end id alone. With ``special_as_text``, texts that spell out special tokens don't get their ids.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch):
                counts, ids = encoder(tokenizer, special_as_text).encode(part["text"])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.full(n, shard, np.int32)), pa.array(np.arange(place, place + n)), ragged(ids, counts + 1)],
                    names=["doc_id", "shard", "place", "ids"],
                )
                place += n

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    (
        rows.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInArrow(encoded, "doc_id long, shard int, place long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.create.index", "true")
        .orc(path, compression="zstd")
    )


def read_token_ids(spark: SparkSession, path: str, doc_ids=None) -> DataFrame:
    """Rows (doc_id, shard, place, ids); with ``doc_ids``, a short list, only the stripes that may hold them are read."""
    rows = spark.read.schema("doc_id long, shard int, place long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.filter(F.col("doc_id").isin(list(doc_ids)))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        raw = memoryview(lists.flatten().to_numpy().astype("<u4").tobytes())
        bounds = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
        sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["shard"], batch["place"], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["doc_id", "shard", "place", "n_tokens", "ids_crc32"],
        )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the id stream: doc_id, start, n_tokens, ids_crc32, read from the files.

    ``start`` counts the ids of all documents before it. Running sums are taken
    within each shard; only one total per shard is summed across shards.
    """
    found = read_token_ids(spark, path).mapInArrow(_checksums, "doc_id long, shard int, place long, n_tokens long, ids_crc32 long").checkpoint()
    shards = found.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    shards = shards.select(F.col("shard").alias("s"), before.alias("shard_start"))
    within = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("place")) - F.col("n_tokens")
    return found.withColumn("within", within).join(shards, F.col("shard") == F.col("s")).select(
        "doc_id", (F.col("shard_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
