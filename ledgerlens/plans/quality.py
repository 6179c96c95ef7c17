"""Data-quality checks over the delivery logs and the documents they carry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.documents import (
    as_array,
    as_type,
    content_problem,
    checked,
    node,
    parse_document,
)
from ledgerlens.functions.json_fields import fields_of_batches
from ledgerlens.functions.metrics import growth_percent
from ledgerlens.operators.extract import first_metric_rule, rule_reason, with_document
from ledgerlens.sources.landed import current_versions, state_tree_files, version_counts

# A file landing more than this many days after its quarter ends counts as late.
LATE_AFTER_DAYS = 120

# The map family, and no other, has a hover level. Groups: family, subject, country, state, year, quarter.
_STATE_TREE_ANY = r"^(?!map/[^/]+/country/)(?!(?!map/)[^/]+/[^/]+/hover/)([^/]+)/([^/]+)(?:/hover)?/country/([^/]+)/state/([^/]+)/([0-9]{4})/([1-4])\.json$"


def current_files(files_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """The current version of every path of every landed-file table, with its version count.

    Both halves are partitioned by path, so the join of the newest rows with
    the per-path counts needs no further shuffle of file contents.
    """
    parts = []
    for table, files in files_by_table.items():
        newest = current_versions(files)
        counts = version_counts(files).select("path", "versions")
        parts.append(
            newest.join(counts, "path").select(
                F.lit(table).alias("source_table"), "path", "modified_at", "content", "versions"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def document_revisions(files_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Paths delivered in two or more versions: counts, first and current times, and whether content changed."""
    parts = []
    for table, files in files_by_table.items():
        # texts are compared by digest, so the files themselves aren't shuffled
        versions = files.select("path", "modified_at", F.sha2("content", 256).alias("content")).groupBy("path").agg(
            F.count_distinct("modified_at").alias("versions"),
            F.min_by("content", "modified_at").alias("_first"),
            F.max_by("content", "modified_at").alias("_current"),
            F.min("modified_at").alias("first_modified_at"),
            F.max("modified_at").alias("current_modified_at"),
        )
        parts.append(
            versions.where(F.col("versions") >= 2).select(
                F.lit(table).alias("source_table"),
                "path",
                "versions",
                "first_modified_at",
                "current_modified_at",
                (F.col("_first") != F.col("_current")).alias("changed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bad_file_report(current_docs: DataFrame) -> DataFrame:
    """Current documents that cannot be parsed: empty, blank or invalid JSON, with the reason."""
    reason = content_problem(F.col("content"), parse_document(F.col("content")))
    return current_docs.select("path", "state", "year", "quarter", "modified_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


VERDICT_SCHEMA = "path STRING, state STRING, year INT, quarter INT, content STRING, reason STRING"


def document_verdicts(docs: DataFrame, list_key: str, metric_key: str) -> DataFrame:
    """Every list-of-metrics document with its verdict: valid, or the first rule it breaks."""
    reason = rule_reason(first_metric_rule(F.col("doc"), list_key, metric_key))
    judged = with_document(docs).select("path", "state", "year", "quarter", "content", reason.alias("reason"))
    return judged.withColumn("valid", F.col("reason").isNull())


def state_tree_paths(files: DataFrame, country: str) -> DataFrame:
    """State-tree paths of one country in any family, with family, subject, state, year and quarter (1 to 4)."""
    p = F.col("path")
    return (
        files.where(p.rlike(_STATE_TREE_ANY) & (F.regexp_extract(p, _STATE_TREE_ANY, 3) == country))
        .withColumn("family", F.regexp_extract(p, _STATE_TREE_ANY, 1))
        .withColumn("subject", F.regexp_extract(p, _STATE_TREE_ANY, 2))
        .withColumn("state", F.regexp_extract(p, _STATE_TREE_ANY, 4))
        .withColumn("year", F.regexp_extract(p, _STATE_TREE_ANY, 5).cast("int"))
        .withColumn("quarter", F.regexp_extract(p, _STATE_TREE_ANY, 6).cast("int"))
    )


def delivery_lag_summary(files: DataFrame, country: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """How long after each quarter's end its state-tree files first landed, per family, subject and quarter."""
    keyed = state_tree_paths(files.select("path", "modified_at"), country)
    first = keyed.groupBy("path", "family", "subject", "year", "quarter").agg(
        F.min("modified_at").alias("first_at")
    )
    quarter_end = F.make_timestamp(
        F.when(F.col("quarter") == 4, F.col("year") + 1).otherwise(F.col("year")),
        F.when(F.col("quarter") == 4, F.lit(1)).otherwise(F.col("quarter") * 3 + 1),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    seconds = F.unix_micros(F.col("first_at")).cast("double") / 1e6 - F.unix_micros(quarter_end).cast("double") / 1e6
    lagged = first.withColumn("lag_days", seconds / F.lit(86400.0))
    return lagged.groupBy("family", "subject", "year", "quarter").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("lag_days").alias("min_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > F.lit(float(late_after_days))).alias("late_files"),
    )


def file_gaps(agg_files: DataFrame, country: str) -> DataFrame:
    """Quarters missing inside each (subject, state) file series of the aggregated tree.

    The span of a series runs from its first to its last quarter present;
    every quarter of the span is generated with ``sequence`` per series and
    the present ones are removed with an anti join.
    """
    keyed = state_tree_paths(agg_files.select("path"), country).where(F.col("family") == "aggregated")
    present = keyed.select("subject", "state", (F.col("year") * 4 + F.col("quarter") - 1).alias("t")).distinct()
    spans = present.groupBy("subject", "state").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    every = spans.select("subject", "state", F.explode(F.sequence("lo", "hi")).alias("t"))
    missing = every.join(present, ["subject", "state", "t"], "left_anti")
    return missing.select(
        "subject",
        "state",
        F.floor(F.col("t") / 4).cast("int").alias("year"),
        (F.col("t") % 4 + 1).cast("int").alias("quarter"),
    )


def restated_state_totals(files: DataFrame, prefix: str) -> DataFrame:
    """Per re-delivered transaction file: total amount of its first and current versions, and the change.

    Each delivery's amount (the sum of its entries' first-instrument
    amounts) is computed inside the row with array functions.
    The first and the current version must pass the strict transaction-document
    checks; versions between them are only counted.
    """
    listed = state_tree_files(files, prefix)
    spans = listed.groupBy(F.col("path").alias("_path")).agg(
        F.count_distinct("modified_at").alias("versions"), F.min("modified_at").alias("_first"), F.max("modified_at").alias("_current")
    )
    ends = listed.join(spans.where("versions >= 2"), F.col("path") == F.col("_path")).where("modified_at = _first OR modified_at = _current")
    docs = with_document(ends)
    problem = rule_reason(first_metric_rule(F.col("doc"), "transactionData", "paymentInstruments"))
    valid = docs.select(
        "path", "state", "year", "quarter", "modified_at", "versions", checked(F.col("doc"), problem, F.col("path")).alias("doc")
    )
    items = as_array(node(F.col("doc"), "$.data.transactionData"))
    amounts = F.filter(
        F.transform(items, lambda e: as_type(node(e, "$.paymentInstruments[0].amount"), "double")),
        lambda a: a.isNotNull(),
    )
    total = F.when(F.size(amounts) > 0, F.aggregate(amounts, F.lit(0.0), lambda acc, a: acc + a))
    per_version = valid.select("path", "state", "year", "quarter", "versions", "modified_at", total.alias("amount"))
    per_path = per_version.groupBy("path", "state", "year", "quarter", "versions").agg(
        F.min_by("amount", "modified_at").alias("first_amount"),
        F.max_by("amount", "modified_at").alias("current_amount"),
    )
    return per_path.select(
        "state",
        "year",
        "quarter",
        "versions",
        "first_amount",
        "current_amount",
        growth_percent(F.col("current_amount"), F.col("first_amount")).alias("change_percentage"),
    )


def document_field_history(files: DataFrame, country: str) -> DataFrame:
    """Every field that the current documents of each tree carry, its types, and the first and last quarter with it.

    ``tree`` is the folder above the quarters, or above the states. Unreadable
    documents are skipped. The keys inside ``data.hoverData`` are districts and all read ``*``.
    """
    end = r"\Q" + f"country/{country}" + r"\E"
    pattern = f"^(.*{end}|(.*{end}/state)/[^/]+)/([0-9]{{4}})/([0-9]+)\\.json$"
    group = lambda i: F.regexp_extract("path", pattern, i)
    documents = current_versions(files.where(F.col("path").rlike(pattern))).select(
        F.coalesce(F.nullif(group(2), F.lit("")), group(1)).alias("tree"), group(3).cast("int").alias("year"), group(4).cast("int").alias("quarter"), "content"
    )
    run = fields_of_batches(frozenset(["data.hoverData"]))
    found = documents.mapInArrow(run, "tree string, year int, quarter int, field string, json_type string")
    period = F.struct("year", "quarter")
    spans = found.groupBy("tree", "field", "json_type").agg(F.count("*").alias("files"), F.min(period).alias("first"), F.max(period).alias("last"))
    return spans.select(
        "tree", "field", "json_type", "files", *(F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in ("first", "last") for part in ("year", "quarter"))
    )
