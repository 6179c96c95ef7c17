"""Corpus jobs over a folder of Parquet tables: each reads its whole table and returns one row per item."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import exact_dedup, main_text, mixing, near_dedup, neighbours, packing, repeated_passages, suffix_tree_scores, token_store, toxicity
from ledgerlens.session import ensure_checkpoint_dir, run_folder

#: The id that ends a document in the token files.
END_OF_DOCUMENT = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out quarter: doc_id, held_out, score, predicted."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    labels = labels.filter(~toxicity.held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, model).select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return exact_dedup.duplicate_groups(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract(table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mixture takes."""
    return mixing.mix_sizes(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest(table(spark, root, "embeddings"), lambda vec_id: vec_id % 50 == 0)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token ids and return where each document lies in the files."""
    path = f"{run_folder(spark, 'token-files')}/ids"
    token_store.write_token_ids(table(spark, root, "documents"), path, tokenizer_file(), END_OF_DOCUMENT)
    return token_store.token_index(spark, path)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 ids, one row per piece."""
    return packing.pack(table(spark, root, "documents"), tokenizer_file())


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_dedup.near_groups(table(spark, root, "documents"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of 400 bytes, and a digest of the rest."""
    return repeated_passages.without_repeats(table(spark, root, "documents")).drop("kept")


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is, by a model of the documents outside the held-out seventh."""
    held_out = lambda doc_id: F.crc32(doc_id.cast("string")) % 7 == 2
    scores = suffix_tree_scores.language_scores(table(spark, root, "documents"), lambda doc_id: ~held_out(doc_id))
    return scores.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")
