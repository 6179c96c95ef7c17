"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to the documents of a data folder. Each stage's
result is written as Parquet under the shared checkpoint folder and read back
by the next, so a lost executor costs one stage's missing tasks at most, and every
stage can be inspected.

1. toxicity: documents scored as toxic go.
2. exact_dedup: of documents with equal texts, one stays.
3. near_dedup: of each group of near duplicates, one stays.
4. mix_sources: documents are taken as often as the source weights ask.
5. pack: the mix becomes full sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, jobs, mixing, near_dedup, packing, toxicity
from ledgerlens.session import ensure_checkpoint_dir, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, judged by a model fitted on the folder's labels."""
    ensure_checkpoint_dir(spark)
    labels = jobs.table(spark, sf_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    ensure_checkpoint_dir(spark)
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    ensure_checkpoint_dir(spark)
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, kept or left out so that the sources reach their target weights."""
    ensure_checkpoint_dir(spark)
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 ids."""
    ensure_checkpoint_dir(spark)
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = run_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(docs.schema).parquet(f"{folder}/{name}")
    return docs
