"""Exact deduplication by content-defined chunk recipes.

Each text is cut where its own content says so (at sentence ends), so equal
passages give equal chunks wherever they stand. Every distinct chunk gets a
short identifier, which is checked against the chunk's characters once. A
document is then only the ordered list of its identifiers, its recipe, and
equal texts are found by comparing recipes: the long texts don't move again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A chunk ends at the first sentence end after 512 characters, and after 8,192 in any case.
CHUNK = r"(?s).{512,8192}?[.!?\n]\s|.{1,8192}"


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def _two_hashes(chunk: Column) -> Column:
    return F.array(F.xxhash64(chunk), F.xxhash64(F.lit(1), chunk))


def _digest(chunk: Column) -> Column:
    return F.array(*(F.conv(F.substring(F.sha2(chunk, 256), at, 15), 16, 10).cast("long") for at in (1, 16, 31, 46)))


def chunk_identifier(texts: DataFrame, text: str = "text"):
    """An identifier function under which no two different chunks of ``texts`` share an identifier.

    Spark groups the chunks by their characters, so each distinct chunk is
    compared and moved once however often it occurs. Two 64-bit hashes are
    tried first and a cryptographic digest if they ever clash.
    """
    chunks = texts.select(F.explode(F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(CHUNK), F.lit(0))).alias("c"))
    distinct = chunks.groupBy("c").agg(F.lit(1).alias("one"))
    for identify in (_two_hashes, _digest):
        clashes = distinct.groupBy(identify(F.col("c")).alias("id")).agg(F.count("*").alias("n")).filter("n > 1")
        if clashes.isEmpty():
            return identify
    raise ValueError("different chunks share a SHA-256 digest")


def recipes(docs: DataFrame, identify, text: str = "text") -> Column:
    """The ordered chunk identifiers of each text, as one array column."""
    chunks = F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(CHUNK), F.lit(0))
    return F.flatten(F.transform(chunks, identify))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z. The
    document with the largest id stays. Null texts count as empty, an empty
    text is equal to other empty texts only, and a null id is smaller than any
    other. Rows that repeat an id within a group are one document listed again:
    they carry the same decision.
    """
    identify = chunk_identifier(docs, text)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        recipes(docs, identify, text).alias("recipe"),
        F.sha2(ascii_lower(F.col(text)), 256).alias("text_sha256"),
    ).checkpoint()
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # only groups of several rows need a look-up: a single document keeps itself
    shared = groups.filter("group_size > 1").withColumnRenamed("recipe", "r")
    return rows.join(shared, F.col("recipe") == F.col("r"), "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("group_size").isNull().__or__(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were.

    The row with the largest id stays, as in ``duplicate_groups``; of rows that
    also repeat that id, one stays.
    """
    identify = chunk_identifier(docs, text)
    keyed = docs.withColumn("__recipe", recipes(docs, identify, text))
    keep = keyed.groupBy("__recipe").agg(F.max(doc_id).alias("__keep")).withColumnRenamed("__recipe", "__r")
    staying = keyed.join(
        keep, (F.col("__recipe") == F.col("__r")) & F.col(doc_id).eqNullSafe(F.col("__keep")), "left_semi"
    )
    return staying.dropDuplicates(["__recipe"]).drop("__recipe")
