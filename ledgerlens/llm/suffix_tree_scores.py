"""How likely documents are, by a probabilistic suffix tree over the corpus's words.

A word is predicted from the words before it. The tree's nodes are contexts: the last
one or two words, where these make up at least a given share of the training tokens.
That share bounds the number of contexts, but not the words that may follow one.
A context is kept only if it predicts its own followers, each left out in turn, better than
its shorter suffix does. Its distribution is smoothed with its suffix's, down to the
root, which holds the words' own frequencies. Each word is scored by the longest kept context before it.

Contexts are few and known to every task. What follows them has no such bound and stays distributed:

1. Documents are encoded in slices: the slice's distinct words, and each token's place among them.
2. For each length of context, from none up, a slice's distinct grams (a context and the word after it)
   go to buckets by hash, with their counts in the slice. The counts in the whole corpus come back.
3. Spark joins each gram with its suffix's probability and sums up what every context gains.
   Frequent grams are the contexts of the next length.
4. Each slice is scored with the counts of its own grams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import slices
from ledgerlens.llm.hashing import BASE, mix, text_bytes, word_hashes
from ledgerlens.llm.near_dedup import stored

#: Text bytes of a slice, and tokens of the corpus for each bucket, about.
SLICE_BYTES, BUCKET_TOKENS = 4_000_000, 6_000_000
#: Words in the longest contexts, and the least share of training tokens that a context makes up.
LONGEST, LEAST_SHARE = 2, 3e-5
#: What is taken off each count after a context and given to its suffix's distribution.
DISCOUNT = 0.9
#: The word that ends every text. As a context it stands for the start of the next one.
END_WORD = np.uint64(1)
#: Slices are large rows, so few of them are held before they are written.
LARGE_ROWS = {"parquet.block.size": 16_000_000, "parquet.page.size.row.check.min": 1}


def packed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed, after their number."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def unpacked(value: pa.Scalar, kind: type) -> np.ndarray:
    data = value.as_buffer()
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), codec="zstd"), kind)


def encode_slices(docs: DataFrame) -> DataFrame:
    """One row for many documents (doc_id, text, learned): their ids, token counts, tokens, and distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                words, text, _ = word_hashes(*text_bytes(part["text"]))
                counts = np.bincount(text, minlength=part.num_rows)
                words, tokens = np.unique(np.insert(words, np.cumsum(counts), END_WORD), return_inverse=True)
                lists = (pa.array([x], pa.list_(k)) for x, k in ((part["doc_id"], pa.int64()), (part["learned"], pa.bool_()), (counts + 1, pa.int64())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), *lists, pa.array([len(tokens)]), *(pa.array([packed(x)], pa.binary()) for x in (tokens.astype(np.int32), words))],
                    names=["slice", "docs", "learned", "counts", "size", "tokens", "words"],
                )
                name += 1

    schema = "slice long, docs array<long>, learned array<boolean>, counts array<long>, size long, tokens binary, words binary"
    return stored(docs.mapInArrow(run, schema), "encoded-slices", **LARGE_ROWS)


def gram_names(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """64-bit names of contexts with the word after each."""
    return mix(words + contexts.astype(np.uint64) * BASE)


@dataclass
class Contexts:
    """The contexts of one length, in order of their names."""

    names: np.ndarray
    #: The place of each one's suffix among the contexts that are a word shorter.
    suffix: np.ndarray
    #: Training tokens after each context, distinct ones, and whether it is kept.
    n: np.ndarray
    kinds: np.ndarray
    kept: np.ndarray

    def find(self, names: np.ndarray) -> np.ndarray:
        """The place of each name, or -1."""
        if not len(self.names):
            return np.full(len(names), -1)
        place = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
        return np.where(self.names[place] == names, place, -1)


def slice_grams(tokens: np.ndarray, words: np.ndarray, tree: list[Contexts]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length of context: the tokens that follow one, the distinct grams' contexts and words, and each such token's gram."""
    where, contexts, after, gram = np.arange(len(tokens)), np.zeros(len(words), np.int64), words, tokens
    yield where, contexts, after, gram
    for longer in tree:
        context = np.full(len(tokens), -1)
        # the last token ends a text, and so stands before the first
        context[(where + 1) % len(tokens)] = longer.find(gram_names(contexts, after))[gram]
        where = np.flatnonzero(context >= 0)
        grams, gram = np.unique(context[where] * len(words) + tokens[where], return_inverse=True)
        contexts, after = grams // len(words), words[grams % len(words)]
        yield where, contexts, after, gram


def dealt(contexts: np.ndarray, after: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each gram, and the grams' order by bucket."""
    bucket = (((gram_names(contexts, after) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32)
    return bucket, np.argsort(bucket, kind="stable")


def corpus_counts(encoded: DataFrame, tree: list[Contexts], buckets: int) -> DataFrame:
    """Training counts of the grams with the longest contexts of ``tree``.

    Rows with a slice hold the counts of its grams in one bucket; the others are the distinct grams (context, word, n).
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, name in enumerate(batch["slice"].to_pylist()):
                tokens, words = unpacked(batch["tokens"][i], np.int32), unpacked(batch["words"][i], np.uint64)
                *_, (where, contexts, after, gram) = slice_grams(tokens, words, tree)
                learned = np.repeat(batch["learned"][i].values.to_numpy(zero_copy_only=False), batch["counts"][i].values.to_numpy())
                seen = np.bincount(gram[learned[where]], minlength=len(after))
                bucket, order = dealt(contexts, after, buckets)
                present, first = np.unique(bucket[order], return_index=True)
                columns = (contexts.astype(np.uint16), after, seen.astype(np.int32))
                parts = [pa.array([packed(x) for x in np.split(c[order], first[1:])][: len(present)], pa.binary()) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(present), name)), pa.array(present.astype(np.int64)), *parts], names=["slice", "bucket", "contexts", "words", "seen"]
                )

    def add_up(table: pa.Table) -> pa.Table:
        contexts, words, seen = ([unpacked(x, k) for x in table[c]] for c, k in (("contexts", np.uint16), ("words", np.uint64), ("seen", np.int32)))
        ends = np.cumsum([len(x) for x in words])
        contexts, words = np.concatenate(contexts), np.concatenate(words)
        _, first, gram = np.unique(gram_names(contexts, words), return_index=True, return_inverse=True)
        totals = np.bincount(gram, np.concatenate(seen), len(first)).astype(np.int64)
        known = np.flatnonzero(totals)
        answers = pa.table({"slice": table["slice"], "bucket": table["bucket"], "totals": pa.array([packed(x) for x in np.split(totals[gram], ends[:-1])], pa.binary())})
        grams = pa.table({"context": contexts[first[known]].astype(np.int32), "word": words[first[known]].view(np.int64), "n": totals[known]})
        return pa.concat_tables([answers, grams], promote_options="default")

    asked = encoded.select("slice", "learned", "counts", "tokens", "words").mapInArrow(deal, "slice long, bucket long, contexts binary, words binary, seen binary")
    return stored(asked.groupBy("bucket").applyInArrow(add_up, "slice long, bucket long, totals binary, context int, word long, n long"), "corpus-counts")


class SuffixTree:
    """The contexts of each length, and the corpus's counts of all grams with them."""

    def __init__(self, encoded: DataFrame):
        self.buckets = int(encoded.agg(F.sum("size")).first()[0] or 0) // BUCKET_TOKENS + 8
        self.contexts: list[Contexts] = []
        self.counts = [corpus_counts(encoded, [], self.buckets)]
        grams = self.grams(0)
        self.n, self.v = (int(x or 0) for x in grams.agg(F.sum("n"), F.count("*")).first())
        #: The distribution after each context, one table for each length: (context, word, p)
        self.after = [grams.select("context", "word", ((F.col("n") + 1) / (self.n + self.v + 1)).alias("p"))]
        for _ in range(LONGEST):
            self.contexts.append(self._longer())
            self.counts.append(corpus_counts(encoded, self.contexts, self.buckets))
            self.after.append(self._grown())

    def grams(self, length: int) -> DataFrame:
        """The distinct training grams with contexts of this length."""
        return self.counts[length].filter("slice is null").select("context", "word", "n")

    def _longer(self) -> Contexts:
        """The frequent grams, as contexts of one more word; none reaches back over the start of a text."""
        frequent = self.grams(len(self.contexts)).filter(F.col("n") >= max(2, LEAST_SHARE * self.n))
        if self.contexts:
            frequent = frequent.filter(F.col("word") != int(END_WORD))
        found = frequent.toArrow()
        context, word = found["context"].to_numpy(), found["word"].to_numpy().view(np.uint64)
        names = gram_names(context, word)
        order = np.argsort(names)
        suffix = np.zeros(len(names), np.int64)
        if self.contexts:
            shorter = self.contexts[-1]
            suffix = shorter.find(gram_names(shorter.suffix[context], word))
        return Contexts(names[order], suffix[order], *(np.zeros(len(names), k) for k in (np.int64, np.int64, bool)))

    def _grown(self) -> DataFrame:
        """Find which of the longest contexts to keep; the distributions after them."""
        longest, grams = self.contexts[-1], self.grams(len(self.contexts))
        sizes = grams.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).toArrow()
        place = sizes["context"].to_numpy()
        longest.n[place], longest.kinds[place] = sizes["total"].to_numpy(), sizes["kinds"].to_numpy()
        known = pa.table({"context": np.arange(len(longest.n), dtype=np.int32), "suffix": longest.suffix.astype(np.int32), "total": longest.n, "kinds": longest.kinds})
        shorter = self.after[-1].withColumnRenamed("context", "suffix")
        spark = grams.sparkSession
        joined = stored(grams.join(spark.createDataFrame(known), "context").join(shorter, ["suffix", "word"]), "grams")
        n, p, total, kinds = (F.col(c) for c in ("n", "p", "total", "kinds"))
        smoothed = lambda n, total, kinds: (F.greatest(n - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * p) / total
        left_out = smoothed(n - 1, total - 1, kinds - (n == 1).cast("int"))
        gains = joined.groupBy("context").agg(F.sum(n * F.ln(left_out / p)).alias("gain")).filter("gain > 0").toArrow()
        longest.kept[gains["context"].to_numpy()] = True
        kept = spark.createDataFrame(pa.table({"context": np.arange(len(longest.n), dtype=np.int32), "kept": longest.kept}))
        return joined.join(kept, "context").select("context", "word", F.when(F.col("kept"), smoothed(n, total, kinds)).otherwise(p).alias("p"))


def language_scores(docs: DataFrame, learned: Callable[[Column], Column]) -> DataFrame:
    """log10 probabilities of every document (doc_id, text), learned from those whose id meets ``learned``.

    Columns: doc_id, learned, n_tokens, n_known (tokens that occur in training
    texts), train_tokens, base_score (by the words' counts alone, with one added
    to each) and score. Tokens are the words, with A-Z lower-cased, and one end for each text.
    A null text is empty and consists of its end. Repeated rows count, and are scored, each for
    itself. Whole texts are used, however long. An empty table gives an empty result.
    """
    condition = F.coalesce(learned(F.col("doc_id")), F.lit(True)).alias("learned")
    encoded = encode_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", condition))
    tree = SuffixTree(encoded)
    contexts, buckets, train_tokens, room = tree.contexts, tree.buckets, tree.n, tree.n + tree.v + 1

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row, right = left.slice(0, 1), right.sort_by([("length", "ascending"), ("bucket", "ascending")])
        tokens, words = unpacked(row["tokens"][0], np.int32), unpacked(row["words"][0], np.uint64)
        for length, (where, context, after, gram) in enumerate(slice_grams(tokens, words, contexts)):
            answers = right.filter(pa.compute.equal(right["length"], length))["totals"]
            n = np.zeros(len(after), np.int64)
            n[dealt(context, after, buckets)[1]] = np.concatenate([n[:0], *(unpacked(x, np.int64) for x in answers)])
            if length == 0:
                known, base = (n > 0)[gram], ((n + 1) / room)[gram]
                p = base.copy()
            else:
                level = contexts[length - 1]
                kept, total = level.kept[context], np.maximum(level.n[context], 1)
                own = np.where(kept, np.maximum(n - DISCOUNT, 0) / total, 0.0)
                shorter = np.where(kept, DISCOUNT * level.kinds[context] / total, 1.0)
                p[where] = own[gram] + shorter[gram] * p[where]
        sizes = row["counts"][0].values.to_numpy()
        first = np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": row["docs"][0].values, "learned": row["learned"][0].values, "n_tokens": sizes, "n_known": np.add.reduceat(known.astype(np.int64), first),
            "train_tokens": np.full(len(sizes), train_tokens), "base_score": np.add.reduceat(np.log10(base), first), "score": np.add.reduceat(np.log10(p), first),
        })

    answers = [c.filter("slice is not null").select("slice", F.lit(i).alias("length"), "bucket", "totals") for i, c in enumerate(tree.counts)]
    for more in answers[1:]:
        answers[0] = answers[0].unionByName(more)
    schema = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return encoded.select("slice", "docs", "learned", "counts", "tokens", "words").groupBy("slice").cogroup(answers[0].groupBy("slice")).applyInArrow(score, schema)
