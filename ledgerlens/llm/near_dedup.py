"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of 5-word shingles overlap by the
threshold. The join looks at few shingles (prefix filtering): with all
documents sorting their shingles from rare to frequent, two similar documents
must share one among their first few. Shingles that one set alone has come
first, so most documents have no shared shingle in their prefix and drop out
without being compared.

Steps:

1. Equal sets become one class, named by a 64-bit hash of the set.
2. Shingle hashes travel in packed blocks to the bucket that counts them; only
   those that several classes share come back.
3. Each class keeps its shared shingles, rarest first, and its prefix.
4. On every prefix shingle one class is the hub. All others are verified
   against it, which links the bulk of large groups by one pair a member.
5. What links don't connect yet is compared pair by pair. No link between different groups is lost.

Length, positional and suffix filters drop pairs before their sets are fetched. The
suffix filter knows how many shared shingles each set has in each of a few parts, cut by
hash. Two sets can't have more in common than the lesser number of every part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.encoding import slices
from ledgerlens.llm.hashing import HASHED_BYTES, mix, shingles
from ledgerlens.session import run_folder

#: Shingles counted in one bucket, about, and the bytes kept of each hash there.
BUCKET_SHINGLES, KEPT_BYTES = 1_500_000, 6
#: Parts into which the suffix filter cuts a set.
SUFFIX_PARTS = 8


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """``df`` written to a new shared folder, with the writer's ``options``, and read from there."""
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.options(**options).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_names(found: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit name of each text's shingle set."""
    sizes, total = np.bincount(text, minlength=n).astype(np.int64), np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5BF03635)))])
    ends = np.cumsum(sizes)
    return sizes, mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def document_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, class) of each document; documents without words are a class each, of size 0."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, HASHED_BYTES):
                sizes, names = set_names(*shingles(part["text"]), part.num_rows)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes), pa.array(names)], names=["doc_id", "n_shingles", "class"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_shingles long, class long")


def packed_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """Shingle hashes by bucket, one row for many documents: who has how many, and the hashes."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, HASHED_BYTES):
                found, text = shingles(part["text"])
                sizes, names = set_names(found, text, part.num_rows)
                first = np.zeros(part.num_rows, bool)
                first[np.unique(names, return_index=True)[1]] = True
                found, text = found[first[text]], text[first[text]]
                bucket = (found % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                found, text, (present, begin) = found[order], text[order], np.unique(bucket[order], return_index=True)
                rows = []
                for b, at, end in zip(present, begin, [*begin[1:], len(found)]):
                    who, counts = np.unique(text[at:end], return_counts=True)
                    hashes = found[at:end].view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES]
                    rows.append((int(b), names[who].tobytes(), sizes[who].astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(), hashes.tobytes()))
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["bucket", "who", "sizes", "counts", "hashes"]
                )

    return docs.select("text").mapInArrow(run, "bucket int, who binary, sizes binary, counts binary, hashes binary")


def shared_shingles(table: pa.Table) -> pa.Table:
    """Of one bucket, the shingles that several classes have: (class, n, shared), shared being (frequency, shingle) pairs."""
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    counts = join("counts", np.int32)
    who, sizes = np.repeat(join("who", np.int64), counts), np.repeat(join("sizes", np.int32), counts)
    kept = join("hashes", np.uint8).reshape(-1, KEPT_BYTES)
    hashes = np.zeros((len(kept), 8), np.uint8)
    hashes[:, :KEPT_BYTES] = kept
    hashes = hashes.view(np.int64).ravel() | (np.int64(table["bucket"][0].as_py() % 32768) << np.int64(48))
    order = np.argsort(hashes, kind="stable")
    again = np.zeros(len(order), bool)
    again[1:] = hashes[order][1:] == hashes[order][:-1]
    again[:-1] |= again[1:]
    order = order[again]  # hashes of one row only need no further look
    order = order[np.lexsort((who[order], hashes[order]))]
    h, w = hashes[order], who[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (w[1:] != w[:-1])
    h, w, s = h[new], w[new], sizes[order][new]
    _, place, frequency = np.unique(h, return_inverse=True, return_counts=True)
    frequency = frequency[place]
    h, w, s, frequency = (x[frequency > 1] for x in (h, w, s, frequency))
    order = np.argsort(w, kind="stable")
    h, w, s, frequency = h[order], w[order], s[order], frequency[order]
    starts = np.flatnonzero(np.concatenate([[True], w[1:] != w[:-1]])) if len(w) else np.zeros(0, np.int64)
    pairs = pa.StructArray.from_arrays([pa.array(frequency.astype(np.int32)), pa.array(h)], names=["f", "h"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(w)).astype(np.int32)), pairs)
    return pa.table({"class": w[starts], "n": s[starts].astype(np.int64), "shared": lists})


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets overlap by three quarters of their union, each checked once on the whole sets."""
    left = sets.select(F.col("class").alias("a"), F.col("n").alias("na"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("class").alias("b"), F.col("n").alias("nb"), F.col("shingles").alias("sb"))
    overlap = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(right, "b").join(left, "a").filter(7 * overlap >= 3 * (F.col("na") + F.col("nb"))).select("a", "b")


def may_overlap(parts: Column | str, other: Column | str, sizes: Column) -> Column:
    """The suffix filter: whether sets of ``sizes`` shingles together can share enough, by their shingles in each part."""
    most = F.aggregate(F.zip_with(parts, other, lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda total, x: total + x)
    return 7 * most >= 3 * sizes


def class_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar classes of ``sets`` (class, n, shingles from rare to frequent, alone, prefix, parts)."""
    entries = stored(
        sets.select("class", "n", "alone", "parts", F.posexplode(F.slice("shingles", F.lit(1), F.col("prefix"))).alias("i", "h")).select(
            "h", "class", "n", "alone", "parts", (F.col("n") - F.col("alone") - F.col("i")).alias("rest")
        ),
        "near-prefixes",
    )
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    # the class with the fewest shingles of its own is most like all others
    hubs = entries.groupBy("h").agg(F.min(F.struct("alone", "class", "n", "parts")).alias("hub"), F.count("*").alias("m")).filter("m > 1")
    fits = (4 * F.least("n", "hub.n") >= 3 * F.greatest("n", "hub.n")) & may_overlap("parts", "hub.parts", F.col("n") + F.col("hub.n"))
    first = entries.join(hubs, "h").filter((F.col("class") != F.col("hub.class")) & fits).select(*pair("hub.class", "class")).distinct().checkpoint()
    linked = verified(first, sets).checkpoint()
    # connected classes need no further comparison; only pairs across their components are left
    label = components(linked).select(F.col("vertex").alias("v"), F.col("component").alias("to"))
    marked = entries.join(label, F.col("class") == F.col("v"), "left").select("h", "class", "n", "rest", "parts", F.coalesce("to", "class").alias("l"))
    usual = marked.groupBy("h").agg(F.mode("l", True).alias("usual"), F.min("l").alias("lo"), F.max("l").alias("hi")).filter("lo != hi").select("h", "usual")
    few = marked.join(usual, "h").filter("l != usual").select("h", *(F.col(c).alias("x" + c) for c in ("class", "n", "rest", "parts", "l")), "usual")
    across = few.join(marked, "h").filter(
        (F.col("l") != F.col("xl")) & ((F.col("l") == F.col("usual")) | (F.col("class") < F.col("xclass")))
        & (7 * F.least("rest", "xrest") >= 3 * (F.col("n") + F.col("xn"))) & may_overlap("parts", "xparts", F.col("n") + F.col("xn"))
    )
    left = across.select(*pair("class", "xclass")).distinct().join(first, ["a", "b"], "left_anti")
    return linked.union(verified(left, sets))


def near_groups(docs: DataFrame) -> DataFrame:
    """The group of near duplicates of each document (doc_id, text): doc_id, n_shingles, component_id.

    Documents are linked when 100 times the shingles they share is at least 75
    times the shingles they have together. ``component_id`` is the smallest
    doc_id that links reach. Documents without words are linked with none. Rows that
    repeat an id each get a row; a null id never names a group of others.
    """
    rows = document_sets(docs).checkpoint()
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = int(total // BUCKET_SHINGLES) + 8
    packed = packed_shingles(docs, buckets).repartition(max(buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "bucket")
    shared = packed.groupBy("bucket").applyInArrow(shared_shingles, "class long, n long, shared array<struct<f:int,h:long>>")
    # a shingle's upper bits name its bucket, so the shingles of one row lie in one part
    part = F.shiftright(F.get("shared", F.lit(0))["h"], 48) % SUFFIX_PARTS
    parts = F.array(*(F.sum(F.when(part == i, F.size("shared")).otherwise(0)) for i in range(SUFFIX_PARTS)))
    sets = shared.groupBy("class", "n").agg(F.flatten(F.collect_list("shared")).alias("s"), F.sum(F.size("shared")).alias("m"), parts.alias("parts"))
    sets = sets.withColumn("alone", F.col("n") - F.col("m")).withColumn("prefix", (F.floor(F.col("n") / 4) + 1 - F.col("alone")).cast("int"))
    sets = sets.filter("prefix > 0").select("class", "n", "alone", "prefix", "parts", F.transform(F.sort_array("s"), lambda x: x["h"]).alias("shingles"))
    found = components(class_links(stored(sets, "near-sets")))
    classes = rows.filter("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least"), F.count("*").alias("m"))
    classes = classes.join(found, F.col("class") == F.col("vertex"), "left").select("class", "least", "m", "component")
    joined = classes.filter("component is not null").groupBy("component").agg(F.min("least").alias("all"))
    groups = classes.filter("component is not null or m > 1").join(joined, "component", "left").select(F.col("class").alias("c"), F.coalesce("all", "least").alias("component_id"))
    return rows.join(groups, (F.col("class") == F.col("c")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id; all columns as they were."""
    groups = near_groups(docs).filter("doc_id != component_id").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(groups, F.col("doc_id") == F.col("__dropped"), "left_anti")
