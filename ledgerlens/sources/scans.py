"""Scans of the landed documents: current versions with their path keys.

A scan returns one row per current document. Strict scans fail the job on
any unreadable document; the tolerant scan flags such documents instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.documents import (
    as_array,
    as_type,
    content_problem,
    checked,
    fail_unless_valid,
    node,
    parse_document,
)
from ledgerlens.sources.landed import current_versions, national_files, state_tree_files


def _validated(docs: DataFrame) -> DataFrame:
    """Keep every document, failing the job on an unreadable one.

    A filter, not a projection, so the check runs even when the caller reads
    none of the document text; the text itself is passed on unparsed.
    """
    problem = content_problem(F.col("content"), parse_document(F.col("content")))
    return docs.where(fail_unless_valid(problem, F.col("path")))


def scan_state_tree(files: DataFrame, prefix: str) -> DataFrame:
    """Every current ``<prefix>/state/<s>/<yyyy>/<q>.json`` document with its path keys.

    Fails the job if any selected document is empty, blank or not exactly
    one JSON value. Returns ``path, state, year, quarter, doc`` with ``doc``
    the unchanged text.
    """
    docs = _validated(current_versions(state_tree_files(files, prefix)))
    return docs.select("path", "state", "year", "quarter", F.col("content").alias("doc"))


def scan_national_tree(files: DataFrame, prefix: str) -> DataFrame:
    """Every current ``<prefix>/<yyyy>/<q>.json`` document; deeper ``state/`` paths are not read.

    Fails the job on an unreadable document. Returns ``path, year, quarter, doc``.
    """
    docs = _validated(current_versions(national_files(files, prefix)))
    return docs.select("path", "year", "quarter", F.col("content").alias("doc"))


def scan_tolerant(files_by_prefix: Mapping[str, DataFrame]) -> DataFrame:
    """Current state-tree documents of several prefixes, flagging unreadable ones.

    ``files_by_prefix`` maps a tree prefix to the landed-file table holding
    it. No document is dropped: empty, blank, truncated or otherwise invalid
    text gives ``is_corrupt`` true and a NULL ``doc``. ``subject`` is the
    first folder of the path ('aggregated', 'map' or 'top').
    """
    parts = []
    for prefix, files in files_by_prefix.items():
        parts.append(current_versions(state_tree_files(files, prefix)))
    docs = parts[0]
    for p in parts[1:]:
        docs = docs.unionByName(p)
    corrupt = content_problem(F.col("content"), parse_document(F.col("content"))).isNotNull()
    return docs.select(
        "path",
        F.split_part(F.col("path"), F.lit("/"), F.lit(1)).alias("subject"),
        "state",
        "year",
        "quarter",
        corrupt.alias("is_corrupt"),
        F.when(~corrupt, F.col("content")).alias("doc"),
    )


def _features(boundary_files: DataFrame, value) -> DataFrame:
    """One row per feature of the current GeoJSON files with ``value`` of it; an unreadable file fails the job."""
    files = current_versions(boundary_files.where(F.col("path").endswith(".geojson")))
    parsed = files.select("path", "content", parse_document(F.col("content")).alias("_doc"))
    problem = content_problem(F.col("content"), F.col("_doc"))
    valid = parsed.select("path", checked(F.col("_doc"), problem, F.col("path")).alias("_doc"))
    return valid.select("path", F.posexplode(F.transform(as_array(node(F.col("_doc"), "$.features")), value)).alias("feature_index", "_value"))


def _display_name(feature: Column) -> Column:
    return as_type(node(feature, "$.properties.NAME_1"), "string")


def scan_region_features(boundary_files: DataFrame) -> DataFrame:
    """One row per feature of the current GeoJSON boundary files, with its display name.

    ``feature_index`` is the 0-based position in the ``features`` array and
    ``display_name`` the feature's ``properties.NAME_1`` (NULL when absent
    or null). Geometry is never materialised. An unreadable file fails the job.
    """
    return _features(boundary_files, _display_name).withColumnRenamed("_value", "display_name")


def scan_region_boxes(boundary_files: DataFrame) -> DataFrame:
    """Every boundary feature with the box around its outline: ``west``, ``south``, ``east`` and ``north``.

    Features without coordinates have NULLs there.
    """

    def named_outline(feature: Column) -> Column:
        # outlines nest their points to different depths, but a point always opens with two numbers
        return F.struct(_display_name(feature).alias("display_name"), F.to_json(node(feature, "$.geometry.coordinates")).alias("outline"))

    ends = []
    for axis in (1, 2):
        numbers = F.regexp_extract_all(F.col("_value.outline"), F.lit(r"\[([-+.\deE]+),([-+.\deE]+)"), F.lit(axis)).cast("array<double>")
        ends.append((F.array_min(numbers), F.array_max(numbers)))
    (west, east), (south, north) = ends
    return _features(boundary_files, named_outline).select(
        "path", "feature_index", "_value.display_name", west.alias("west"), south.alias("south"), east.alias("east"), north.alias("north")
    )
