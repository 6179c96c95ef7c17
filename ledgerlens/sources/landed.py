"""Landed-file tables: the delivery log of quarterly statistics documents.

Each landed-file table has one row per delivery of one file: ``path`` (relative
to the data root, ``/``-separated), ``modified_at`` (when that version landed)
and ``content`` (the whole file as text). A path can be delivered many times;
the delivery with the greatest ``modified_at`` is the current version.

Paths follow the statistics tree layout::

    aggregated/<subject>/country/<country>/state/<state>/<year>/<q>.json
    map/<subject>/hover/country/<country>/state/<state>/<year>/<q>.json
    top/<subject>/country/<country>/<year>/<q>.json              (national)
    top/<subject>/country/<country>/state/<state>/<year>/<q>.json

so the state, year and quarter of a document come from its path, never from
its body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.documents import accept_repeated_keys

# Landed-file tables and the document families they hold.
AGG_FILES = "agg_files"
MAP_FILES = "map_files"
TOP_FILES = "top_files"
BOUNDARY_FILES = "boundary_files"
DOCUMENT_TABLES = (AGG_FILES, MAP_FILES, TOP_FILES)
LANDED_TABLES = (AGG_FILES, MAP_FILES, TOP_FILES, BOUNDARY_FILES)

# Subjects of the statistics tree.
TRANSACTION = "transaction"
INSURANCE = "insurance"
USER = "user"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``; documents in it may repeat keys."""
    accept_repeated_keys(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tree_prefix(family: str, subject: str, country: str) -> str:
    """Folder of one family and subject: e.g. ``map/transaction/hover/country/<c>``."""
    hover = "/hover" if family == "map" else ""
    return f"{family}/{subject}{hover}/country/{country}"


def _quoted(prefix: str) -> str:
    return r"\Q" + prefix + r"\E"


def state_tree_pattern(prefix: str) -> str:
    """Regex for ``<prefix>/state/<state>/<yyyy>/<q>.json``; groups: state, year, quarter."""
    return "^" + _quoted(prefix) + r"/state/([^/]+)/([0-9]{4})/([0-9]+)\.json$"


def national_pattern(prefix: str) -> str:
    """Regex for ``<prefix>/<yyyy>/<q>.json``; groups: year, quarter."""
    return "^" + _quoted(prefix) + r"/([0-9]{4})/([0-9]+)\.json$"


def under(prefix: str) -> Column:
    """Cheap prefix test that Parquet can use for row-group pruning."""
    return F.col("path").startswith(prefix + "/")


def state_tree_files(files: DataFrame, prefix: str) -> DataFrame:
    """Keep state-tree documents under ``prefix`` and add ``state``, ``year``, ``quarter``.

    Loose files (manifests, locks, partial downloads) and other depths are
    dropped. The state folder name is kept verbatim, including ``&`` and spaces.
    """
    pattern = state_tree_pattern(prefix)
    return (
        files.where(under(prefix) & F.col("path").rlike(pattern))
        .withColumn("state", F.regexp_extract("path", pattern, 1))
        .withColumn("year", F.regexp_extract("path", pattern, 2).cast("int"))
        .withColumn("quarter", F.regexp_extract("path", pattern, 3).cast("int"))
    )


def national_files(files: DataFrame, prefix: str) -> DataFrame:
    """Keep national documents exactly at ``<prefix>/<yyyy>/<q>.json`` and add year, quarter."""
    pattern = national_pattern(prefix)
    return (
        files.where(under(prefix) & F.col("path").rlike(pattern))
        .withColumn("year", F.regexp_extract("path", pattern, 1).cast("int"))
        .withColumn("quarter", F.regexp_extract("path", pattern, 2).cast("int"))
    )


def current_versions(files: DataFrame) -> DataFrame:
    """The current version of every path: its delivery with the greatest ``modified_at``.

    Rows equal in path and modified_at are copies of one delivery, so ties
    cannot disagree. Written as a rank-one window so that Spark keeps only
    each path's newest row per input partition before the shuffle. The keys
    that come from the path also partition the window, which changes nothing in
    the result and lets filters on them reach the scan.
    """
    keys = [c for c in ("path", "state", "year", "quarter") if c in files.columns]
    newest_first = Window.partitionBy(*keys).orderBy(F.col("modified_at").desc())
    return files.withColumn("_rank", F.row_number().over(newest_first)).where("_rank = 1").drop("_rank")


def version_counts(files: DataFrame) -> DataFrame:
    """Per path: number of distinct versions, first and latest delivery times."""
    return files.groupBy("path").agg(
        F.count_distinct("modified_at").alias("versions"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("current_modified_at"),
    )


def current_state_tree(spark: SparkSession, root: str, table: str, prefix: str) -> DataFrame:
    """Current versions of the state-tree documents of one family and subject."""
    return current_versions(state_tree_files(read_table(spark, root, table), prefix))


def current_national(spark: SparkSession, root: str, table: str, prefix: str) -> DataFrame:
    """Current versions of the national documents of one family and subject."""
    return current_versions(national_files(read_table(spark, root, table), prefix))
