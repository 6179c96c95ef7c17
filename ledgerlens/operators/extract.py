"""Extractors: flatten nested quarterly documents into typed tables.

Every extractor takes the current versions of one document family (columns
``path``, ``year``, ``quarter``, ``content`` and, for state-tree documents,
``state``) and returns one of the stored tables. Strict extractors fail the
job on a document that lacks a key they need; lenient ones substitute
defaults for absent keys and emit placeholder rows for unreadable files.

All work is column expressions over ``VARIANT`` values and ``explode``: no
Python runs per row, and no shuffle is needed, so extraction scales with the
number of files and stays inside whole-stage code generation where Spark can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.documents import (
    as_array,
    as_object_map,
    as_type,
    content_problem,
    checked,
    field_or_default,
    is_null_or_absent,
    node,
    parse_document,
)

# Rule codes of document validation, in the order they are checked, and the
# reason each reports. The first failing rule of a file is its reason.
RULE_REASONS = {
    1: "invalid_json",
    2: "missing_list",
    3: "missing_key",
    4: "empty_metric",
    5: "missing_key",
}

# List levels of the top-list documents, in the order they are stacked.
TOP_LEVELS = ("states", "districts", "pincodes")

# Brand given to a device entry that has no brand key.
UNKNOWN_BRAND = "Unknown"


def with_document(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed VARIANT, NULL when unreadable) to document rows."""
    return docs.withColumn("doc", parse_document(F.col("content")))


def rule_reason(code: Column) -> Column:
    """Map a rule code from :func:`first_metric_rule` to its reason text.

    Looked up by position, so that ``code`` is computed once. Spark would
    check the whole document again for every rule it is compared with. Not
    ``element_at``, which Spark takes to be never NULL here.
    """
    return F.try_element_at(F.array(*[F.lit(reason) for _, reason in sorted(RULE_REASONS.items())]), code)


def first_metric_rule(doc: Column, list_key: str, metric_key: str) -> Column:
    """The first rule a list-of-metrics document breaks, as a code; NULL when valid.

    The document must hold ``data.<list_key>``, a list whose entries each
    have ``name`` and a non-empty ``<metric_key>`` list whose first element
    has ``count`` and ``amount``. Explicit JSON nulls satisfy a key.
    """
    entries = F.try_variant_get(doc, f"$.data.{list_key}", f"array<struct<name: variant, {metric_key}: variant>>")

    def entry_rule(e: Column) -> Column:
        metrics = e[metric_key]
        complete = node(metrics, "$[0].count").isNotNull() & node(metrics, "$[0].amount").isNotNull()
        return (
            F.when(e["name"].isNull() | metrics.isNull(), F.lit(3))
            .when(complete, F.lit(None))
            .when(F.size(as_array(metrics)) == 0, F.lit(4))
            .otherwise(F.lit(5))
        )

    no_list = F.array(F.when(doc.isNull(), F.lit(1)).otherwise(F.lit(2)))
    return F.array_min(F.coalesce(F.transform(entries, entry_rule), no_list))


def _strict_first_metric(
    docs: DataFrame, list_key: str, metric_key: str, key_cols: list[str], names: tuple[str, str, str]
) -> DataFrame:
    """Shared transform of the four list-of-metrics extractors.

    One row per list entry: its name and the count and amount of the first
    element of its metric list; later elements are ignored.
    """
    name_col, count_col, amount_col = names
    parsed = with_document(docs)
    problem = rule_reason(first_metric_rule(F.col("doc"), list_key, metric_key))
    valid = parsed.select(*key_cols, checked(F.col("doc"), problem, F.col("path")).alias("doc"))
    entry_type = f"struct<name: string, {metric_key}: array<struct<count: bigint, amount: double>>>"
    entries = F.try_variant_get(F.col("doc"), f"$.data.{list_key}", f"array<{entry_type}>")
    first = F.get(F.col(f"e.{metric_key}"), F.lit(0))
    return valid.select(*key_cols, F.explode(entries).alias("e")).select(
        *key_cols,
        F.col("e.name").alias(name_col),
        first["count"].alias(count_col),
        first["amount"].alias(amount_col),
    )


_STATE_KEYS = ["state", "year", "quarter"]


def extract_agg_trans(docs: DataFrame) -> DataFrame:
    """Strict. State transaction documents to one row per payment category."""
    return _strict_first_metric(
        docs,
        "transactionData",
        "paymentInstruments",
        _STATE_KEYS,
        ("transaction_type", "transaction_count", "transaction_amount"),
    )


def extract_agg_insur(docs: DataFrame) -> DataFrame:
    """Strict. State insurance documents to one row per listed category."""
    return extract_agg_trans(docs)


def extract_map_trans(docs: DataFrame) -> DataFrame:
    """Strict. District transaction documents to one row per district.

    The district name lands in ``transaction_type``, as in the stored table.
    """
    return _strict_first_metric(
        docs,
        "hoverDataList",
        "metric",
        _STATE_KEYS,
        ("transaction_type", "transaction_count", "transaction_amount"),
    )


def extract_map_insur(docs: DataFrame) -> DataFrame:
    """Strict. District insurance documents to one row per district (in ``insurance_type``)."""
    return _strict_first_metric(
        docs,
        "hoverDataList",
        "metric",
        _STATE_KEYS,
        ("insurance_type", "insurance_count", "insurance_amount"),
    )


def _devices(doc: Column) -> Column:
    return as_array(node(doc, "$.data.usersByDevice"))


def extract_agg_users(docs: DataFrame) -> DataFrame:
    """Lenient. User documents to per-brand rows carrying the state totals.

    A file without devices, or one that cannot be read, gives one placeholder
    row with a NULL brand and every measure zero, even when the file has
    totals. Absent keys take defaults ('Unknown', 0, 0.0); explicit nulls
    stay NULL.
    """
    parsed = with_document(docs)
    doc = F.col("doc")
    devices = _devices(doc)
    has_devices = doc.isNotNull() & (F.size(devices) > 0)
    users = field_or_default(node(doc, "$.data.aggregated.registeredUsers"), "bigint", 0)
    opens = field_or_default(node(doc, "$.data.aggregated.appOpens"), "bigint", 0)
    exploded = parsed.select(
        *_STATE_KEYS,
        F.when(has_devices, users).alias("_users"),
        F.when(has_devices, opens).alias("_opens"),
        F.explode_outer(F.when(has_devices, devices)).alias("d"),
    )
    d = F.col("d")
    placeholder = d.isNull()
    zero = F.lit(0).cast("bigint")
    return exploded.select(
        *_STATE_KEYS,
        F.when(placeholder, F.lit(None).cast("string"))
        .otherwise(field_or_default(node(d, "$.brand"), "string", UNKNOWN_BRAND))
        .alias("brand"),
        F.when(placeholder, zero).otherwise(field_or_default(node(d, "$.count"), "bigint", 0)).alias(
            "registered_users"
        ),
        F.when(placeholder, zero).otherwise(F.col("_opens")).alias("app_opens"),
        F.when(placeholder, zero).otherwise(F.col("_users")).alias("total_registered_users"),
        F.when(placeholder, zero).otherwise(F.col("_opens")).alias("total_app_opens"),
        F.when(placeholder, F.lit(0.0))
        .otherwise(field_or_default(node(d, "$.percentage"), "double", 0.0))
        .alias("user_percentage"),
    )


def extract_device_shares(docs: DataFrame) -> DataFrame:
    """Lenient. One row per device with its user count and share.

    An unreadable file gives one ``(NULL, 0, 0.0)`` row; a readable file
    without devices gives none.
    """
    parsed = with_document(docs)
    doc = F.col("doc")
    corrupt = doc.isNull()
    placeholder = F.array(F.lit(None).cast("variant"))
    exploded = parsed.select(
        *_STATE_KEYS,
        corrupt.alias("_corrupt"),
        F.explode(F.when(corrupt, placeholder).otherwise(_devices(doc))).alias("d"),
    )
    d = F.col("d")
    bad = F.col("_corrupt")
    return exploded.select(
        *_STATE_KEYS,
        F.when(bad, F.lit(None).cast("string"))
        .otherwise(field_or_default(node(d, "$.brand"), "string", UNKNOWN_BRAND))
        .alias("user_brand"),
        F.when(bad, F.lit(0).cast("bigint")).otherwise(field_or_default(node(d, "$.count"), "bigint", 0)).alias(
            "user_count"
        ),
        F.when(bad, F.lit(0.0)).otherwise(field_or_default(node(d, "$.percentage"), "double", 0.0)).alias(
            "user_percentage"
        ),
    )


def device_totals_problem(doc: Column, content: Column) -> Column:
    """Why the strict device extractor rejects a file, or NULL."""
    aggregated = node(doc, "$.data.aggregated")
    devices = _devices(doc)
    device_missing_key = F.exists(
        devices, lambda d: node(d, "$.brand").isNull() | node(d, "$.count").isNull()
    )
    unreadable = content_problem(content, doc)
    return (
        F.when(unreadable.isNotNull(), unreadable)
        .when(is_null_or_absent(node(doc, "$.data")) | is_null_or_absent(aggregated), F.lit("missing_totals"))
        .when(
            node(aggregated, "$.registeredUsers").isNull() | node(aggregated, "$.appOpens").isNull(),
            F.lit("missing_key"),
        )
        .when(F.coalesce(device_missing_key, F.lit(False)), F.lit("missing_key"))
    )


def extract_device_totals(docs: DataFrame) -> DataFrame:
    """Strict. One row per device with the state's user and app-open totals repeated.

    Fails the job on an unreadable file, a missing ``data`` or
    ``data.aggregated``, a missing total, or a device without ``brand`` or
    ``count``. Null or absent device lists give no rows.
    """
    parsed = with_document(docs)
    doc = F.col("doc")
    valid = parsed.select(
        *_STATE_KEYS, checked(doc, device_totals_problem(doc, F.col("content")), F.col("path")).alias("doc")
    )
    users = as_type(node(doc, "$.data.aggregated.registeredUsers"), "bigint")
    opens = as_type(node(doc, "$.data.aggregated.appOpens"), "bigint")
    exploded = valid.select(
        *_STATE_KEYS,
        users.alias("total_registered_users"),
        opens.alias("total_app_opens"),
        F.explode(_devices(doc)).alias("d"),
    )
    d = F.col("d")
    return exploded.select(
        *_STATE_KEYS,
        as_type(node(d, "$.brand"), "string").alias("brand"),
        as_type(node(d, "$.count"), "bigint").alias("registered_users"),
        F.col("total_app_opens").alias("app_opens"),
        "total_registered_users",
        "total_app_opens",
    )


def extract_map_users(docs: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Lenient. District user documents to one row per ``hoverData`` entry.

    An unreadable file gives one row of zeros (district NULL). Absent, null
    or empty ``hoverData`` gives no rows. The stored table drops the district
    name, so equal rows are expected and kept; ``keep_keys=True`` keeps it.
    """
    parsed = with_document(docs)
    doc = F.col("doc")
    corrupt = doc.isNull()
    placeholder = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    hover = F.map_entries(as_object_map(node(doc, "$.data.hoverData")))
    entries = parsed.select(
        *_STATE_KEYS,
        corrupt.alias("_corrupt"),
        F.inline(F.when(corrupt, placeholder).otherwise(hover)),
    ).withColumnRenamed("key", "district").withColumnRenamed("value", "v")
    v = F.col("v")
    bad = F.col("_corrupt")
    cols = [
        *_STATE_KEYS,
        *(["district"] if keep_keys else []),
        F.when(bad, F.lit(0).cast("bigint"))
        .otherwise(field_or_default(node(v, "$.registeredUsers"), "bigint", 0))
        .alias("registered_users"),
        F.when(bad, F.lit(0).cast("bigint")).otherwise(field_or_default(node(v, "$.appOpens"), "bigint", 0)).alias(
            "app_opens"
        ),
    ]
    return entries.select(*cols)


def stack_level_arrays(doc: Column, levels=TOP_LEVELS) -> Column:
    """An array of ``(category, items)`` structs, one per list level of a top-list document."""
    return F.array(
        *[
            F.struct(F.lit(level).alias("category"), as_array(node(doc, f"$.data.{level}")).alias("items"))
            for level in levels
        ]
    )


def top_list_problem(doc: Column, levels=TOP_LEVELS) -> Column:
    """Why a top-list document of metrics is rejected, or NULL. Only the lists of ``levels`` are checked."""

    def entry_bad(e: Column) -> Column:
        metric = node(e, "$.metric")
        return (
            node(e, "$.entityName").isNull()
            | metric.isNull()
            | node(metric, "$.count").isNull()
            | node(metric, "$.amount").isNull()
        )

    any_bad = F.exists(
        F.flatten(
            F.filter(
                F.transform(stack_level_arrays(doc, levels), lambda lv: lv["items"]), lambda items: items.isNotNull()
            )
        ),
        entry_bad,
    )
    return (
        F.when(doc.isNull(), F.lit("invalid_json"))
        .when(node(doc, "$.data").isNull(), F.lit("missing_data"))
        .when(F.coalesce(any_bad, F.lit(False)), F.lit("missing_key"))
    )


def _top_entries(docs: DataFrame, key_cols: list[str], levels=TOP_LEVELS) -> DataFrame:
    """Explode every present level list into ``(category, e)`` rows."""
    lists = docs.select(*key_cols, F.inline(stack_level_arrays(F.col("doc"), levels)))
    return lists.select(*key_cols, "category", F.explode("items").alias("e"))


def _extract_top_metric(
    docs: DataFrame, count_col: str, amount_col: str, levels=TOP_LEVELS, key_cols=("year", "quarter")
) -> DataFrame:
    valid = with_document(docs).select(
        *key_cols, checked(F.col("doc"), top_list_problem(F.col("doc"), levels), F.col("path")).alias("doc")
    )
    e = F.col("e")
    return _top_entries(valid, list(key_cols), levels).select(
        as_type(node(e, "$.entityName"), "string").alias("location"),
        *key_cols,
        "category",
        as_type(node(e, "$.metric.count"), "bigint").alias(count_col),
        as_type(node(e, "$.metric.amount"), "double").alias(amount_col),
    )


def extract_top_trans(docs: DataFrame) -> DataFrame:
    """Stack the national transaction top lists (states, districts, postal codes)."""
    return _extract_top_metric(docs, "transaction_count", "transaction_amount")


def extract_top_insur(docs: DataFrame) -> DataFrame:
    """Stack the national insurance top lists (states, districts, postal codes)."""
    return _extract_top_metric(docs, "insurance_count", "insurance_amount")


def extract_state_postal_codes(docs: DataFrame) -> DataFrame:
    """Strict. The postal codes that per-state transaction top lists name, with their state.

    The other lists of these documents are not read, so faults in them don't matter.
    """
    return _extract_top_metric(docs, "transaction_count", "transaction_amount", ("pincodes",), _STATE_KEYS)


def extract_top_users(docs: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Stack the per-state user top lists into rows.

    Fails on an unreadable file; null or absent ``data`` or levels give no
    rows. Absent ``name`` gives 'Unknown' and absent ``registeredUsers``
    gives 0. The stored table drops state and level; ``keep_keys=True``
    keeps them.
    """
    parsed = with_document(docs)
    problem = content_problem(F.col("content"), F.col("doc"))
    valid = parsed.select(*_STATE_KEYS, checked(F.col("doc"), problem, F.col("path")).alias("doc"))
    e = F.col("e")
    rows = _top_entries(valid, _STATE_KEYS)
    location = field_or_default(node(e, "$.name"), "string", "Unknown").alias("location")
    users = field_or_default(node(e, "$.registeredUsers"), "bigint", 0).alias("registered_users")
    if keep_keys:
        return rows.select("state", location, "year", "quarter", "category", users)
    return rows.select(location, "year", "quarter", users)
