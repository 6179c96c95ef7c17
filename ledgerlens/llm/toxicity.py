"""Toxicity scores from compression distance.

Two zstandard dictionaries hold text from ordinary and from toxic documents. A
window that occurs in toxic text alone shrinks to a single reference under the
toxic dictionary and stays long under the ordinary one. Windows are words,
written out as overlapping letter triples, so that a word made of ordinary
syllables still differs from one that the dictionary holds whole. How many such
windows a text has gives its score; the limits on lengths and the score of each
count are calibrated on labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

PUNCTUATION = "\"'.,;:!?()[]{}<>|#*$%&/\\-_=+~`"
#: Bytes of the ordinary and of the toxic dictionary; windows remembered between texts.
ORDINARY_BYTES, TOXIC_BYTES, MOST_WINDOWS = 110_000, 64_000, 600_000
#: Counts from this on share one calibrated score.
MOST_HITS = 6


def spelled(word: str) -> bytes:
    """A word as overlapping letter triples, its ends marked by spaces."""
    word = f" {word} "
    return " ".join(word[i : i + 3] for i in range(len(word) - 2)).encode()


def dictionary(words: list[str], size: int) -> bytes:
    """Dictionary content of at most ``size`` bytes; the first words stand last, where references are shortest."""
    parts, left = [], size
    for word in words:
        part = spelled(word) + b" "
        if len(part) > left:
            break
        parts.append(part)
        left -= len(part)
    return b"".join(reversed(parts))


class Windows(dict):
    """1 for a word that only the toxic dictionary holds, else 0; found by compressing it with both."""

    def __init__(self, toxic: bytes, ordinary: bytes, whole: int | None = None, margin: int = 2):
        super().__init__()
        self.toxic, self.ordinary = self._compressor(toxic + ordinary), self._compressor(ordinary)
        self.whole, self.margin = whole, margin

    @staticmethod
    def _compressor(content: bytes):
        import zstandard as zstd

        params = zstd.ZstdCompressionParameters.from_level(
            12, source_size=64, dict_size=len(content), format=zstd.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        data = zstd.ZstdCompressionDict(content or b" " * 8, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=params)
        return zstd.ZstdCompressor(compression_params=params, dict_data=data)

    def __missing__(self, word: str) -> int:
        text = spelled(word.strip(PUNCTUATION))
        length = len(self.toxic.compress(text))
        hit = int(length <= self.whole and len(self.ordinary.compress(text)) >= length + self.margin)
        if len(self) >= MOST_WINDOWS:
            self.clear()
        self[word] = hit
        return hit


@dataclass
class ToxicityModel:
    """Both dictionaries, the compressed length of a window held whole, and the score of each count of hits."""

    toxic: bytes
    ordinary: bytes
    whole: int = 0
    scores: tuple[float, ...] = ()

    @cached_property
    def windows(self) -> Windows:
        return Windows(self.toxic, self.ordinary, self.whole)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "windows"}

    def hits(self, text: str | None) -> int:
        """Number of toxic windows in the whole text."""
        return sum(map(self.windows.__getitem__, (text or "").lower().split()))


def _documents_by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update({w.strip(PUNCTUATION) for w in (text or "").lower().split()} - {""})
        for toxic, found in counts.items():
            columns = [pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "n"])


def hit_counts(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``__hits``, the number of toxic windows of each whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = pa.array([model.hits(t) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), hits], names=[*keep, "__hits"])

    schema = StructType([*(docs.schema[c] for c in keep), StructField("__hits", LongType())])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(count, schema)


def train(labelled: DataFrame, sample_docs: int = 20_000) -> ToxicityModel:
    """Fit on rows (doc_id, text, toxic 0 or 1), of which at most about ``sample_docs`` are used.

    The toxic dictionary takes words that at least four toxic documents and one
    in a hundred have, and ordinary documents hardly ever; the ordinary one takes the words
    most ordinary documents share. Copies of a text count once. Without any
    toxic example no window ever counts and every score is 0.
    """
    labelled = labelled.filter("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_docs / max(1, labelled.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = labelled.filter(chosen).dropDuplicates(["text"]).checkpoint()
    total = sample.filter("toxic = 1").count()
    by_word = sample.select("text", "toxic").mapInArrow(_documents_by_word, "word string, toxic int, n long")
    words = by_word.groupBy("word").agg(F.sum(F.col("n") * F.col("toxic")).alias("t"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("o")).checkpoint()
    least = max(4, total // 100)
    only_toxic = words.filter((F.col("t") >= least) & (F.col("o") * 50 <= F.col("t"))).orderBy(F.desc("t"), "word").limit(4_000)
    common = words.filter(F.col("o") * 50 > F.col("t")).orderBy(F.desc("o"), "word").limit(10_000)
    toxic = [r.word for r in only_toxic.collect()]
    model = ToxicityModel(dictionary(toxic, TOXIC_BYTES), dictionary([r.word for r in common.collect()], ORDINARY_BYTES))
    if toxic:
        lengths = sorted(len(model.windows.toxic.compress(spelled(w))) for w in toxic)
        model.whole = model.windows.whole = lengths[len(lengths) * 9 // 10]
    table = hit_counts(sample, model, ["toxic"]).groupBy(F.least("__hits", F.lit(MOST_HITS)).alias("h"), "toxic").count().collect()
    counts, scores = {(r.h, r.toxic): r["count"] for r in table}, []
    for h in range(MOST_HITS + 1):
        bad, good = counts.get((h, 1), 0), counts.get((h, 0), 0)
        share = bad / (bad + good) if bad + good else 1.0
        scores.append(max(share, scores[-1] + 1e-6 if scores else 0.0) if toxic else 0.0)
    model.scores = tuple(min(s, 1.0) for s in scores)
    return model


def calibrated(model: ToxicityModel) -> Column:
    """The score that belongs to ``__hits``."""
    return F.element_at(F.array(*map(F.lit, model.scores)), (F.least("__hits", F.lit(MOST_HITS)) + 1).cast("int"))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, ``score`` from 0 to 1, and ``predicted``, 1 if the score reaches ``threshold``.

    Null and empty texts have no windows and get the score of a text without hits.
    """
    scored = hit_counts(docs, model, ["doc_id"]).select("doc_id", calibrated(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns as they were."""
    return hit_counts(docs, model, docs.columns).filter(calibrated(model) < threshold).select(*docs.columns)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
