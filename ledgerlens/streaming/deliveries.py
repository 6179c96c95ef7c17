"""Structured Streaming over delivery logs: keep tables current as files land.

Deliveries arrive in any order and a path may be re-delivered. Every micro-batch
stores the newest version it saw of each path, and readers take the newest of
all batches, so stale and repeated deliveries, restarts and repeated batches
change nothing. Every so many batches one batch also takes over the current
versions of those before it. Reading then starts there, and its cost follows the
current table instead of all deliveries ever made. Progress lives in the
query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.documents import accept_repeated_keys, as_array, as_type, checked, content_problem, node, parse_document
from ledgerlens.operators.extract import first_metric_rule, rule_reason, with_document
from ledgerlens.sources.landed import current_versions, state_tree_files

LANDED_SCHEMA = "path STRING, modified_at TIMESTAMP, content STRING"

VERSION_SCHEMA = (
    "path STRING, modified_at TIMESTAMP, state STRING, year INT, quarter INT, problem STRING, "
    "rows ARRAY<STRUCT<transaction_type: STRING, transaction_count: BIGINT, transaction_amount: DOUBLE>>"
)

#: One batch in so many also holds the current versions of the batches before it.
MERGE_EVERY = 16


def delivery_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, base_path: str | None = None
) -> DataFrame:
    """A stream of landed-file rows from the Parquet files matching ``source``.

    ``source`` is a folder or a file pattern; ``base_path`` names the folder
    holding it when it is a file or a pattern.
    """
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def delivered_rows(deliveries: DataFrame, list_key: str, metric_key: str) -> DataFrame:
    """Per delivery: its extracted rows, or the rule it breaks.

    A malformed version is kept with its problem, as it matters only while it is the current one.
    """
    item = lambda e, name: node(e, f"$.{metric_key}[0].{name}")
    rows = F.transform(
        as_array(node(F.col("doc"), f"$.data.{list_key}")),
        lambda e: F.struct(
            as_type(node(e, "$.name"), "string").alias("transaction_type"),
            as_type(item(e, "count"), "bigint").alias("transaction_count"),
            as_type(item(e, "amount"), "double").alias("transaction_amount"),
        ),
    )
    problem = rule_reason(first_metric_rule(F.col("doc"), list_key, metric_key))
    return with_document(deliveries).select(
        "path", "modified_at", "state", "year", "quarter", problem.alias("problem"), rows.alias("rows")
    )


def _stored_versions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{VERSION_SCHEMA}, batch_id LONG").parquet(f"{folder}/versions")


def run_latest_rows(
    spark: SparkSession,
    source: str,
    prefix: str,
    folder: str,
    list_key: str = "hoverDataList",
    metric_key: str = "metric",
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Extract list-of-metrics rows as files land; a newer delivery replaces all rows of its path.

    Each run processes the deliveries not yet seen (``availableNow``) and
    stops. The checkpoint in ``folder`` records what was processed, so runs can
    be repeated or resumed after a stop without loss or double counting. Returns
    the current rows.
    """
    deliveries = state_tree_files(delivery_stream(spark, source, max_files_per_trigger, base_path), prefix)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % MERGE_EVERY == 0:
            earlier = _stored_versions(batch.sparkSession, folder).where(
                (F.col("batch_id") >= batch_id - MERGE_EVERY) & (F.col("batch_id") < batch_id)
            )
            batch = batch.unionByName(earlier.drop("batch_id"))
        # a batch that runs again after a failure adds versions that are there already, which readers take once
        current_versions(batch).write.mode("append").parquet(f"{folder}/versions/batch_id={batch_id}")

    query = (
        delivered_rows(deliveries, list_key, metric_key)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return applied_rows(spark, folder)


def applied_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows: for each path, the rows of its newest version. Fails if that version is malformed."""
    versions = _stored_versions(spark, folder)
    last = versions.agg(F.max("batch_id")).first()[0] or 0
    newest = current_versions(versions.where(F.col("batch_id") >= last - last % MERGE_EVERY))
    rows = checked(F.col("rows"), F.col("problem"), F.col("path"))
    return newest.select("state", "year", "quarter", F.inline(rows))


def run_state_period_totals(
    spark: SparkSession,
    source: str,
    prefix: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Totals per state and quarter over everything delivered under ``source`` so far.

    A newer delivery replaces its file's whole contribution. Running again with
    the same ``folder`` resumes where the previous run stopped.
    """
    rows = run_latest_rows(
        spark, source, prefix, folder, "transactionData", "paymentInstruments", max_files_per_trigger, base_path
    )
    return rows.groupBy("state", "year", "quarter").agg(
        F.sum("transaction_count").alias("transactions"), F.sum("transaction_amount").alias("amount")
    )


def bad_delivery_alerts(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose content is empty, blank or not one JSON value, with the reason."""
    reason = content_problem(F.col("content"), parse_document(F.col("content")))
    return deliveries.select("path", "modified_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def run_bad_file_alerts(
    spark: SparkSession,
    sources: dict[str, str],
    folder: str,
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Alert once per distinct bad delivery of the user trees as deliveries stream in.

    ``sources`` maps a user-tree prefix to the folder its landed files appear in.
    Only bad deliveries enter the de-duplication state, so it stays small.
    """
    parts = [
        state_tree_files(delivery_stream(spark, src, max_files_per_trigger, base_path), prefix).select(
            "path", "modified_at", "content"
        )
        for prefix, src in sources.items()
    ]
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    alerts = bad_delivery_alerts(stream).dropDuplicates(["path", "modified_at"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{folder}/alerts/batch_id={batch_id}")

    query = (
        alerts.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("path STRING, modified_at TIMESTAMP, reason STRING, batch_id INT").parquet(
        f"{folder}/alerts"
    ).select("path", "modified_at", "reason").dropDuplicates(["path", "modified_at"])
