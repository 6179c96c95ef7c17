"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight
(Efraimidis and Spirakis). Taking documents of a source in key order until
their sizes reach a budget is then a weighted sample. A source whose budget is
larger than itself is first taken whole as often as it fits (complete epochs);
the sample fills what is left.

The running totals are built from small sums: each source's keys are dealt
into ranges of some thousands of documents, the ranges are summed, and only the
one range in which the budget ends is looked at document by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.near_dedup import stored

#: Source weights in the order of the source names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Documents in one key range of a source, about.
RANGE_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of words, where only space and the control characters 9 to 13 part words."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_weight(text: Column, size: Column) -> Column:
    """A quality weight from 0.2 to 1: texts whose mean word length is that of prose weigh most."""
    mean = F.char_length(text) / F.greatest(size, F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.2), F.lit(1.0) - F.abs(F.log(F.greatest(mean, F.lit(1.0)) / 6.0)) / 2), F.lit(0.2))


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has one row per source (source, source_size, n). The sources
    share ``total_share`` of all words by weight. No target exceeds
    ``most_epochs`` times its source, and what is cut off goes to the others by
    weight. With a common level L, a target is min(cap, weight * L); L is the
    largest level that the sources, in order of cap per weight, allow.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(most_epochs))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    below, rest, every = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(every) * total_share - F.coalesce(F.sum("cap").over(below), F.lit(0.0))
    return (
        capped.withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", "n", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def sampling_key(doc_id: Column, text: Column, weight: Column, seed: int) -> Column:
    """An exponential key with rate ``weight``, the same in every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11)
    return -F.log((bits + 0.5) / float(1 << 53)) / weight


def mixture_plan(docs: DataFrame, **shares) -> DataFrame:
    """Per source: source, source_size, target, epochs and cutoff, from rows (source, size, key).

    A document is taken ``epochs`` times, and once more if its key is at most
    ``cutoff``. The cutoff is the document at which the running size comes
    closest to the part of the target that is no whole epoch.
    """
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sizes, **shares)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = (
        targets.withColumn("epochs", epochs.cast("long"))
        .withColumn("part", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
        .withColumn("ranges", F.ceil(F.col("n") / RANGE_ROWS))
        .withColumnRenamed("source", "s")
        .checkpoint()
    )
    # 1 - exp(-key) spreads the keys evenly over 0 to 1 and keeps their order
    ranged = docs.join(plan.select("s", "ranges", "part"), same("source", "s")).select(
        "s", "part", "size", "key", F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges")).alias("range")
    )
    sums = ranged.groupBy("s", "part", "range").agg(F.sum("size").alias("range_size"))
    running = Window.partitionBy("s").orderBy("range")
    last = (
        sums.withColumn("before", F.sum("range_size").over(running) - F.col("range_size"))
        .filter("before < part and before + range_size >= part")
        .select(F.col("s").alias("ls"), F.col("range").alias("lr"), "before")
    )
    inside = ranged.join(last, same("s", "ls") & (F.col("range") == F.col("lr")))
    within = Window.partitionBy("s").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    cutoffs = (
        inside.withColumn("upto", F.col("before") + F.sum("size").over(within))
        .groupBy("s")
        .agg(F.min_by("key", F.struct(F.abs(F.col("upto") - F.col("part")), F.col("key"))).alias("cutoff"))
        .withColumnRenamed("s", "cs")
    )
    return plan.join(cutoffs, same("s", "cs"), "left").select(
        F.col("s").alias("source"), "source_size", "target", "epochs",
        F.when(F.col("part") > 0.5, F.coalesce("cutoff", F.lit(-1.0))).otherwise(-1.0).alias("cutoff"),
    )


def mix_sizes(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, taken.

    Null texts have size 0, a null source is a source of its own (the last),
    documents without words are never counted as taken, and repeated rows are
    separate documents. An empty table gives an empty result.
    """
    size = word_count(F.col("text"))
    rows = (
        docs.select("doc_id", "source", "text", size.alias("size"))
        .select("doc_id", "source", "size", sampling_key(F.col("doc_id"), F.col("text"), prose_weight(F.col("text"), F.col("size")), seed).alias("key"))
        .checkpoint()
    )
    plan = mixture_plan(rows, **shares).withColumnRenamed("source", "s")
    times = F.col("epochs") + (F.col("key") <= F.col("cutoff")).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken")
    )


def mix_documents(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it, all columns as they were."""
    key = sampling_key(F.col("doc_id"), F.col("text"), prose_weight(F.col("text"), F.col("__size")), seed)
    sized = docs.withColumn("__size", word_count(F.col("text")))
    plan = mixture_plan(sized.select("source", F.col("__size").alias("size"), key.alias("key")).checkpoint(), **shares)
    plan = plan.select(F.col("source").alias("__s"), F.col("epochs").alias("__epochs"), F.col("cutoff").alias("__cutoff"))
    # written, so that Spark knows how small it is and sends it to the documents instead of shuffling their texts by source
    plan = stored(plan, "mixture-plan")
    times = F.col("__epochs") + (key <= F.col("__cutoff")).cast("long")
    taken = sized.join(plan, F.col("source").eqNullSafe(F.col("__s"))).withColumn("__times", times.cast("int"))
    return taken.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__times")))).select(*docs.columns)
