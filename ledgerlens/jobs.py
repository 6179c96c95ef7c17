"""Runnable jobs: each takes a session and a data root and returns a DataFrame.

The data root holds the landed-file tables (``agg_files``, ``map_files``,
``top_files``, ``boundary_files``) and ``region_names`` as Parquet. Every job
builds the stored tables it needs from the current file versions and then
runs one report, scan or check. Jobs that write tables write them under a new
folder inside the session's ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import extract as ex
from ledgerlens.operators import regions, sketches
from ledgerlens.plans import history, quality, reports
from ledgerlens.session import job_folder, run_folder
from ledgerlens.sources import scans, sinks
from ledgerlens.streaming import deliveries
from ledgerlens.sources.landed import (
    AGG_FILES,
    BOUNDARY_FILES,
    INSURANCE,
    MAP_FILES,
    TOP_FILES,
    TRANSACTION,
    USER,
    current_national,
    current_state_tree,
    current_versions,
    national_files,
    read_table,
    state_tree_files,
    tree_prefix,
)

# Country folder of the statistics tree.
COUNTRY = "avalora"

# Period and category the dashboard opens with.
DASHBOARD_YEAR = 2023
DASHBOARD_QUARTER = 2
DASHBOARD_CATEGORY = "merchant payments"

# Deliveries from this moment on count as new when the stored report is refreshed.
REFRESH_SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _agg_docs(spark: SparkSession, root: str, subject: str, country: str = COUNTRY) -> DataFrame:
    return current_state_tree(spark, root, AGG_FILES, tree_prefix("aggregated", subject, country))


def _map_docs(spark: SparkSession, root: str, subject: str, country: str = COUNTRY) -> DataFrame:
    return current_state_tree(spark, root, MAP_FILES, tree_prefix("map", subject, country))


def _top_national_docs(spark: SparkSession, root: str, subject: str, country: str = COUNTRY) -> DataFrame:
    return current_national(spark, root, TOP_FILES, tree_prefix("top", subject, country))


def _top_state_docs(spark: SparkSession, root: str, subject: str, country: str = COUNTRY) -> DataFrame:
    return current_state_tree(spark, root, TOP_FILES, tree_prefix("top", subject, country))


# Stored tables, built from current document versions.


def agg_trans_table(spark: SparkSession, root: str) -> DataFrame:
    return ex.extract_agg_trans(_agg_docs(spark, root, TRANSACTION))


def agg_insur_table(spark: SparkSession, root: str) -> DataFrame:
    return ex.extract_agg_insur(_agg_docs(spark, root, INSURANCE))


def agg_users_table(spark: SparkSession, root: str) -> DataFrame:
    return ex.extract_agg_users(_agg_docs(spark, root, USER))


def map_trans_table(spark: SparkSession, root: str) -> DataFrame:
    return ex.extract_map_trans(_map_docs(spark, root, TRANSACTION))


def map_insur_table(spark: SparkSession, root: str) -> DataFrame:
    return ex.extract_map_insur(_map_docs(spark, root, INSURANCE))


def map_users_table(spark: SparkSession, root: str, keep_keys: bool = False) -> DataFrame:
    return ex.extract_map_users(_map_docs(spark, root, USER), keep_keys=keep_keys)


def top_trans_table(spark: SparkSession, root: str) -> DataFrame:
    return ex.extract_top_trans(_top_national_docs(spark, root, TRANSACTION))


def top_insur_table(spark: SparkSession, root: str) -> DataFrame:
    return ex.extract_top_insur(_top_national_docs(spark, root, INSURANCE))


def top_users_table(spark: SparkSession, root: str, keep_keys: bool = False) -> DataFrame:
    return ex.extract_top_users(_top_state_docs(spark, root, USER), keep_keys=keep_keys)


# Reports.


def transaction_dynamics(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """Totals, amount growth and trend label per state, category and quarter (the flagship report)."""
    return reports.transaction_dynamics(agg_trans_table(spark, root), ordered)


def category_growth(spark: SparkSession, root: str) -> DataFrame:
    """Country-wide totals and amount growth per category and quarter."""
    return reports.category_growth(agg_trans_table(spark, root))


def device_engagement(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """Engagement per state, brand and quarter, growth against the brand's previous row."""
    return reports.device_engagement(agg_users_table(spark, root), ordered=ordered)


def device_engagement_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per state, brand and quarter, growth against the same state and brand."""
    return reports.device_engagement(agg_users_table(spark, root), per_state=True)


def insurance_penetration(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """District insurance totals, growth and penetration, keeping the row-join inflation."""
    return reports.insurance_penetration(map_insur_table(spark, root), agg_trans_table(spark, root), ordered=ordered)


def insurance_penetration_direct(spark: SparkSession, root: str) -> DataFrame:
    """District insurance penetration as policies per hundred state transactions."""
    return reports.insurance_penetration(map_insur_table(spark, root), agg_trans_table(spark, root), fanout=False)


def top_insurance_growth(spark: SparkSession, root: str) -> DataFrame:
    """The ten district-quarter insurance rows with the highest value growth."""
    return reports.top_insurance_growth(insurance_penetration(spark, root, ordered=False))


def insurance_policy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of insurance policies and their value per state and quarter."""
    return reports.insurance_policy_growth(agg_insur_table(spark, root))


def district_engagement(spark: SparkSession, root: str) -> DataFrame:
    """App opens per registered user per district and state."""
    return reports.district_engagement(map_users_table(spark, root, keep_keys=True))


def national_top_list_churn(spark: SparkSession, root: str) -> DataFrame:
    """Places that enter and leave the national top lists between consecutive quarters."""
    return reports.national_top_list_churn(top_trans_table(spark, root), top_insur_table(spark, root))


def state_postal_codes(spark: SparkSession, root: str) -> DataFrame:
    """Transaction totals per postal code within each state."""
    return reports.state_postal_codes(ex.extract_state_postal_codes(_top_state_docs(spark, root, TRANSACTION)))


def market_expansion(spark: SparkSession, root: str, ordered: bool = True) -> DataFrame:
    """All-time totals and mean quarterly growth per state."""
    return reports.market_expansion(agg_trans_table(spark, root), ordered)


def market_metrics_long(spark: SparkSession, root: str) -> DataFrame:
    """Market-expansion totals reshaped to one row per state and metric."""
    return reports.market_metrics_long(market_expansion(spark, root, ordered=False))


def state_district_totals(spark: SparkSession, root: str) -> DataFrame:
    """State totals stacked on top-listed location totals, all list levels mixed."""
    return reports.state_district_totals(agg_trans_table(spark, root), top_trans_table(spark, root))


def state_district_totals_by_level(spark: SparkSession, root: str) -> DataFrame:
    """State totals stacked on totals of top-listed districts only."""
    return reports.state_district_totals(agg_trans_table(spark, root), top_trans_table(spark, root), level="districts")


def category_transaction_bars(spark: SparkSession, root: str) -> DataFrame:
    """Transaction counts per category of the stacked state and location totals."""
    return reports.category_transaction_bars(state_district_totals(spark, root))


def state_totals(spark: SparkSession, root: str) -> DataFrame:
    """The map view's per-state totals for the dashboard quarter and category."""
    return reports.state_totals(agg_trans_table(spark, root), DASHBOARD_YEAR, DASHBOARD_QUARTER, DASHBOARD_CATEGORY)


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-category counts with display labels for the dashboard quarter."""
    return reports.category_totals(agg_trans_table(spark, root), DASHBOARD_YEAR, DASHBOARD_QUARTER)


def top_states(spark: SparkSession, root: str) -> DataFrame:
    """Top ten states by amount in the dashboard quarter."""
    return reports.top_states(agg_trans_table(spark, root), DASHBOARD_YEAR, DASHBOARD_QUARTER)


def top_districts(spark: SparkSession, root: str) -> DataFrame:
    """Top ten district names by amount in the dashboard quarter."""
    return reports.top_districts(map_trans_table(spark, root), DASHBOARD_YEAR, DASHBOARD_QUARTER)


def top_postal_codes(spark: SparkSession, root: str) -> DataFrame:
    """Top ten top-listed locations (all levels) by amount in the dashboard quarter."""
    return reports.top_postal_codes(top_trans_table(spark, root), DASHBOARD_YEAR, DASHBOARD_QUARTER)


def top_postal_codes_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Top ten postal codes by top-listed amount in the dashboard quarter."""
    return reports.top_postal_codes(top_trans_table(spark, root), DASHBOARD_YEAR, DASHBOARD_QUARTER, level="pincodes")


def top_insurance_locations(spark: SparkSession, root: str) -> DataFrame:
    """Top ten top-listed locations by insurance amount in the dashboard quarter."""
    return reports.top_insurance_locations(top_insur_table(spark, root), DASHBOARD_YEAR, DASHBOARD_QUARTER)


def district_leaderboard_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Top ten districts by amount within each state and quarter."""
    return reports.district_leaderboard_per_state(map_trans_table(spark, root))


def district_transaction_growth(spark: SparkSession, root: str) -> DataFrame:
    """Amount growth and trend label per state and district."""
    return reports.district_transaction_growth(map_trans_table(spark, root))


def category_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of its state's quarterly amount."""
    return reports.category_share_by_state(agg_trans_table(spark, root))


def district_share_of_state(spark: SparkSession, root: str) -> DataFrame:
    """Each district's share of its state's quarterly amount."""
    return reports.district_share_of_state(map_trans_table(spark, root), agg_trans_table(spark, root))


def brand_leaders_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Leading known device brand per state and quarter, with its share of known-brand users."""
    return reports.brand_leaders_by_state(agg_users_table(spark, root))


def top_user_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location with the most registered users per state, list level and quarter."""
    return reports.top_user_locations(top_users_table(spark, root, keep_keys=True))


def user_growth_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Users, opens, opens per user and user growth per state and quarter."""
    return reports.user_growth_by_state(agg_users_table(spark, root))


def user_source_consistency(spark: SparkSession, root: str) -> DataFrame:
    """District-document users against state-document users per state and quarter."""
    return reports.user_source_consistency(map_users_table(spark, root), user_growth_by_state(spark, root))


def state_quarter_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, insurance and users side by side per state and quarter."""
    return reports.state_quarter_scorecard(
        agg_trans_table(spark, root), agg_insur_table(spark, root), agg_users_table(spark, root)
    )


def national_list_consistency(spark: SparkSession, root: str) -> DataFrame:
    """National top-list state entries against state-document totals."""
    return reports.national_list_consistency(top_trans_table(spark, root), agg_trans_table(spark, root))


def type_trend_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bar extents of amount per category and trend label."""
    return reports.type_trend_bars(transaction_dynamics(spark, root, ordered=False))


def brand_growth_bars(spark: SparkSession, root: str) -> DataFrame:
    """Gains and losses of app opens per brand and state, as the brand growth chart stacks them."""
    return reports.brand_growth_bars(device_engagement(spark, root, ordered=False))


def insurance_state_bars(spark: SparkSession, root: str) -> DataFrame:
    """Insurance value and penetration summed per state and district."""
    return reports.insurance_state_bars(insurance_penetration(spark, root, ordered=False))


def brand_hierarchy_totals(spark: SparkSession, root: str) -> DataFrame:
    """Brand and brand-by-state totals of opens and engagement rates."""
    return reports.brand_hierarchy_totals(device_engagement(spark, root, ordered=False))


def brand_stacked_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Stacked engagement heights per quarter number over brand-year series."""
    return reports.brand_stacked_engagement(device_engagement(spark, root, ordered=False))


# Regions and the map.


def scan_region_features(spark: SparkSession, root: str) -> DataFrame:
    """Boundary features with their display names."""
    return scans.scan_region_features(read_table(spark, root, BOUNDARY_FILES))


def region_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Boundary features keyed to state slugs (NULL when unmapped)."""
    return regions.lookup_region_key(scan_region_features(spark, root), read_table(spark, root, "region_names"))


def region_map_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The choropleth data: dashboard state totals matched to boundary features."""
    return regions.attach_region_metrics(state_totals(spark, root), region_key_lookup(spark, root))


def unmapped_regions(spark: SparkSession, root: str) -> DataFrame:
    """States without a boundary feature and features without data."""
    return regions.unmapped_regions(agg_trans_table(spark, root), region_key_lookup(spark, root))


def region_key_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """States whose names are spelled most like those of unmapped regions."""
    return regions.suggest_region_keys(region_key_lookup(spark, root), agg_trans_table(spark, root))


def overlapping_regions(spark: SparkSession, root: str) -> DataFrame:
    """Regions whose boxes on the map overlap, within and across boundary files."""
    return regions.overlapping_regions(scans.scan_region_boxes(read_table(spark, root, BOUNDARY_FILES)))


# Scans.


def scan_state_tree(spark: SparkSession, root: str) -> DataFrame:
    """Current state transaction documents with path keys; fails on an unreadable one."""
    prefix = tree_prefix("aggregated", TRANSACTION, COUNTRY)
    return scans.scan_state_tree(read_table(spark, root, AGG_FILES), prefix)


def scan_national_tree(spark: SparkSession, root: str) -> DataFrame:
    """Current national transaction top-list documents; fails on an unreadable one."""
    prefix = tree_prefix("top", TRANSACTION, COUNTRY)
    return scans.scan_national_tree(read_table(spark, root, TOP_FILES), prefix)


def _user_trees(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        tree_prefix("aggregated", USER, COUNTRY): read_table(spark, root, AGG_FILES),
        tree_prefix("map", USER, COUNTRY): read_table(spark, root, MAP_FILES),
    }


def scan_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """Current user documents of both trees, flagging unreadable ones instead of failing."""
    return scans.scan_tolerant(_user_trees(spark, root))


# Extraction.


def extract_agg_trans(spark: SparkSession, root: str) -> DataFrame:
    """State transaction documents flattened and written as the ``agg_trans`` table."""
    return write_table(spark, agg_trans_table(spark, root), "agg_trans")


def extract_agg_insur(spark: SparkSession, root: str) -> DataFrame:
    """State insurance documents flattened and written as the ``agg_insur`` table."""
    return write_table(spark, agg_insur_table(spark, root), "agg_insur")


def extract_agg_users(spark: SparkSession, root: str) -> DataFrame:
    """User documents flattened leniently and written as ``agg_users``; unreadable files are reported."""
    report_corrupt_files(spark, root, "aggregated")
    return write_table(spark, agg_users_table(spark, root), "agg_users")


def extract_device_totals(spark: SparkSession, root: str) -> DataFrame:
    """Strict per-device rows with state totals; fails on an unreadable or incomplete file."""
    return ex.extract_device_totals(_agg_docs(spark, root, USER))


def extract_device_shares(spark: SparkSession, root: str) -> DataFrame:
    """Lenient per-device user counts and shares, with placeholders for unreadable files."""
    return ex.extract_device_shares(_agg_docs(spark, root, USER))


def extract_map_trans(spark: SparkSession, root: str) -> DataFrame:
    """District transaction documents flattened and written as ``map_trans``."""
    return write_table(spark, map_trans_table(spark, root), "map_trans")


def extract_map_insur(spark: SparkSession, root: str) -> DataFrame:
    """District insurance documents flattened and written as ``map_insur``."""
    return write_table(spark, map_insur_table(spark, root), "map_insur")


def extract_map_users(spark: SparkSession, root: str) -> DataFrame:
    """District user documents flattened leniently and written as ``map_users``."""
    report_corrupt_files(spark, root, "map")
    return write_table(spark, map_users_table(spark, root), "map_users")


def extract_map_users_keyed(spark: SparkSession, root: str) -> DataFrame:
    """District user rows keeping the district name."""
    return map_users_table(spark, root, keep_keys=True)


def extract_top_trans(spark: SparkSession, root: str) -> DataFrame:
    """National transaction top lists stacked and written as ``top_trans``."""
    return write_table(spark, top_trans_table(spark, root), "top_trans")


def extract_top_insur(spark: SparkSession, root: str) -> DataFrame:
    """National insurance top lists stacked and written as ``top_insur``."""
    return write_table(spark, top_insur_table(spark, root), "top_insur")


def extract_top_users(spark: SparkSession, root: str) -> DataFrame:
    """Per-state user top lists stacked and written as ``top_users``."""
    return write_table(spark, top_users_table(spark, root), "top_users")


def extract_top_users_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Per-state user top-list rows keeping state and list level."""
    return top_users_table(spark, root, keep_keys=True)


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new run folder and return the written table."""
    out = f"{run_folder(spark, 'tables')}/{name}"
    df.write.parquet(out)
    return spark.read.parquet(out)


def report_corrupt_files(spark: SparkSession, root: str, family: str) -> DataFrame:
    """Write the list of unreadable current user documents of one tree and return it."""
    table = AGG_FILES if family == "aggregated" else MAP_FILES
    docs = current_state_tree(spark, root, table, tree_prefix(family, USER, COUNTRY))
    return write_table(spark, quality.bad_file_report(docs), f"corrupt_{family}_user_files")


# Data quality.


def _documents(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in (AGG_FILES, MAP_FILES, TOP_FILES)}


def current_files(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every landed path, written as a snapshot table keyed by path."""
    tables = {name: read_table(spark, root, name) for name in (AGG_FILES, MAP_FILES, TOP_FILES, BOUNDARY_FILES)}
    snapshot = quality.current_files(tables)
    out = f"{run_folder(spark, 'current_files')}/snapshot"
    snapshot.write.partitionBy("source_table").parquet(out)
    return spark.read.parquet(out).select("source_table", "path", "modified_at", "content", "versions")


def document_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Paths delivered more than once, with version counts and whether the content changed."""
    return quality.document_revisions(_documents(spark, root))


def bad_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Current user documents of both trees that cannot be parsed, with the reason."""
    trees = [
        current_state_tree(spark, root, AGG_FILES, tree_prefix("aggregated", USER, COUNTRY)),
        current_state_tree(spark, root, MAP_FILES, tree_prefix("map", USER, COUNTRY)),
    ]
    return quality.bad_file_report(trees[0].unionByName(trees[1]))


def document_validation(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for current transaction and insurance documents.

    Rejected files go to quarantine whole, with the reason; the valid ones go on to extraction.
    """
    folder = run_folder(spark, "document_validation")
    extractors = {
        ("aggregated", TRANSACTION): ex.extract_agg_trans,
        ("aggregated", INSURANCE): ex.extract_agg_insur,
        ("map", TRANSACTION): ex.extract_map_trans,
        ("map", INSURANCE): ex.extract_map_insur,
    }
    for (family, subject), extract in extractors.items():
        docs, shape = (
            (_agg_docs(spark, root, subject), ("transactionData", "paymentInstruments"))
            if family == "aggregated"
            else (_map_docs(spark, root, subject), ("hoverDataList", "metric"))
        )
        place = f"{folder}/files/family={family}/subject={subject}"
        quality.document_verdicts(docs, *shape).write.partitionBy("valid").parquet(place)
        files = spark.read.schema(f"{quality.VERDICT_SCHEMA}, valid BOOLEAN").parquet(place)
        files.where("NOT valid").write.parquet(f"{folder}/quarantine/{family}_{subject}")
        extract(files.where("valid")).write.parquet(f"{folder}/tables/{family}_{subject}")
    verdicts = spark.read.schema(f"{quality.VERDICT_SCHEMA}, valid BOOLEAN").parquet(f"{folder}/files")
    return verdicts.select("path", "state", "year", "quarter", "valid", "reason")


def delivery_lag_summary(spark: SparkSession, root: str) -> DataFrame:
    """First-delivery lag of state-tree files after their quarter ends, per family, subject and quarter."""
    files = [read_table(spark, root, t).select("path", "modified_at") for t in (AGG_FILES, MAP_FILES, TOP_FILES)]
    return quality.delivery_lag_summary(files[0].unionByName(files[1]).unionByName(files[2]), COUNTRY)


def file_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Quarters missing inside each aggregated (subject, state) file series."""
    return quality.file_gaps(read_table(spark, root, AGG_FILES), COUNTRY)


def restated_state_totals(spark: SparkSession, root: str) -> DataFrame:
    """First against current total amount of every re-delivered state transaction file."""
    return quality.restated_state_totals(
        read_table(spark, root, AGG_FILES), tree_prefix("aggregated", TRANSACTION, COUNTRY)
    )


def document_field_history(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the landed documents with its types and its first and last quarter."""
    files = [f.select("path", "modified_at", "content") for f in _documents(spark, root).values()]
    return quality.document_field_history(files[0].unionByName(files[1]).unionByName(files[2]), COUNTRY)


# Versions over time.


def _agg_trans_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return state_tree_files(read_table(spark, root, AGG_FILES), tree_prefix("aggregated", TRANSACTION, COUNTRY))


def agg_trans_history(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered version of the state transaction figures and when it was current, stored as a table."""
    rows = deliveries.delivered_rows(_agg_trans_deliveries(spark, root), "transactionData", "paymentInstruments")
    return write_table(spark, reports.delivery_history(rows), "agg_trans_history")


def first_published_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth and trend of every quarter when it was first published, next to today's."""
    return history.first_published_growth(agg_trans_history(spark, root))


def state_totals_as_published(spark: SparkSession, root: str) -> DataFrame:
    """State totals as they were known at the start of every quarter since the first delivery."""
    versions = agg_trans_history(spark, root)
    return history.state_totals_on(versions, history.quarter_starts(versions))


def refresh_transaction_dynamics(spark: SparkSession, root: str, since: dt.datetime = REFRESH_SINCE) -> DataFrame:
    """Take the deliveries from ``since`` on into the stored report of the time before, and return the rows that changed."""
    folder, files = run_folder(spark, "refresh_transaction_dynamics"), _agg_trans_deliveries(spark, root)
    before = agg_trans_history(spark, root).where((F.col("valid_from") < since) & (F.col("valid_to").isNull() | (F.col("valid_to") >= since)))
    history.store_report(spark, folder, reports.transaction_dynamics(before, ordered=False), files.where(F.col("modified_at") < since))
    return history.refresh_report(spark, folder, files)


# Statistics.


def trend_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of quarterly growth per trend label."""
    return reports.trend_box_stats(transaction_dynamics(spark, root, ordered=False))


def approx_growth_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of quarterly growth per trend label."""
    return reports.approx_growth_quantiles(transaction_dynamics(spark, root, ordered=False))


def amount_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line trend and next-quarter forecast per state and category."""
    return reports.amount_trend_forecast(transaction_dynamics(spark, root, ordered=False))


def growth_quantiles_by_years(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of quarterly growth per trend label over every span of years, from stored sketches."""
    growth = transaction_dynamics(spark, root, ordered=False)
    stored = write_table(spark, sketches.quarterly_sketches(growth, "trend_status", "growth_percentage"), "growth_sketches")
    return sketches.span_quantiles(stored, "trend_status", sketches.year_spans(stored), {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def seasonal_amount_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next quarter's amount per state and category from exponential smoothing with a season."""
    return reports.seasonal_amount_forecast(transaction_dynamics(spark, root, ordered=False))


def growth_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Quarters from which a state and category keeps growing at another pace."""
    return reports.growth_shifts(transaction_dynamics(spark, root, ordered=False))


def state_growth_segments(spark: SparkSession, root: str) -> DataFrame:
    """Market segments of states by mean growth and size."""
    return reports.state_growth_segments(spark, market_expansion(spark, root, ordered=False))


def approx_distinct_districts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct district names per state over all quarters."""
    return reports.approx_distinct_districts(map_trans_table(spark, root))


# Interchange files, catalog tables and SQL.


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine stored tables, built lazily from current document versions."""
    return {
        "agg_insur": agg_insur_table(spark, root),
        "agg_trans": agg_trans_table(spark, root),
        "agg_users": agg_users_table(spark, root),
        "map_insur": map_insur_table(spark, root),
        "map_trans": map_trans_table(spark, root),
        "map_users": map_users_table(spark, root),
        "top_insur": top_insur_table(spark, root),
        "top_trans": top_trans_table(spark, root),
        "top_users": top_users_table(spark, root),
    }


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export ``agg_trans`` as headed CSV (replacing earlier output) and read it back typed."""
    out = f"{run_folder(spark, 'export_csv')}/agg_trans"
    sinks.export_csv(agg_trans_table(spark, root), out)
    return sinks.read_csv_typed(spark, out, sinks.TABLE_SCHEMAS["agg_trans"])


def load_tables(spark: SparkSession, root: str, database: str = "payments") -> DataFrame:
    """Export ``top_trans`` with its interchange header, load it as a catalog table and return it."""
    folder = run_folder(spark, "load_tables")
    table = top_trans_table(spark, root)
    sinks.export_csv(sinks.interchange_header("top_trans", table), f"{folder}/csv/top_trans")
    loaded = sinks.load_tables(
        spark, f"{folder}/csv", database, f"{folder}/warehouse", {"top_trans": sinks.TABLE_SCHEMAS["top_trans"]}
    )
    return loaded["top_trans"]


def run_sql(spark: SparkSession, root: str) -> DataFrame:
    """Caller SQL with bound values over the stored tables: the map view's state totals."""
    text = (
        "SELECT lower(state) AS state, sum(transaction_count) AS total_transactions, "
        "sum(transaction_amount) AS total_amount FROM agg_trans "
        "WHERE year = :year AND quarter = :quarter AND lower(transaction_type) = lower(:kind) "
        "GROUP BY lower(state)"
    )
    return sinks.run_sql(
        spark,
        text,
        {"agg_trans": agg_trans_table(spark, root)},
        year=DASHBOARD_YEAR,
        quarter=DASHBOARD_QUARTER,
        kind=DASHBOARD_CATEGORY,
    )


def extract_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build and export all nine stored tables; they replace the earlier nine only when every one succeeded.

    ``sinks.published`` reads the current nine from the job's folder. Unreadable user
    files are reported alongside.
    """
    report_corrupt_files(spark, root, "aggregated")
    report_corrupt_files(spark, root, "map")
    return sinks.publish(spark, job_folder(spark, "extract_all_tables", root), stored_tables(spark, root), csv=True)


def report_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """The named tables, extracted and stored once, all from one reading of the delivery logs.

    Each log's files are listed once, so a delivery that lands meanwhile is in all tables or in none.
    """
    logs = {log: read_table(spark, root, log) for log in (AGG_FILES, MAP_FILES, TOP_FILES)}
    of_states = lambda log, *tree: current_versions(state_tree_files(logs[log], tree_prefix(*tree, COUNTRY)))
    made = {
        "agg_trans": lambda: ex.extract_agg_trans(of_states(AGG_FILES, "aggregated", TRANSACTION)),
        "agg_users": lambda: ex.extract_agg_users(of_states(AGG_FILES, "aggregated", USER)),
        "map_insur": lambda: ex.extract_map_insur(of_states(MAP_FILES, "map", INSURANCE)),
        "map_trans": lambda: ex.extract_map_trans(of_states(MAP_FILES, "map", TRANSACTION)),
        "top_trans": lambda: ex.extract_top_trans(current_versions(national_files(logs[TOP_FILES], tree_prefix("top", TRANSACTION, COUNTRY)))),
    }
    return {name: write_table(spark, made[name](), name) for name in names}


def publish_case_reports(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the five case-study reports in one run; all five replace the earlier ones or none does."""
    tables = report_tables(spark, root, "agg_trans", "agg_users", "map_insur", "top_trans")
    agg_trans = tables["agg_trans"]
    made = {
        "transaction_dynamics": reports.transaction_dynamics(agg_trans, ordered=False),
        "device_engagement": reports.device_engagement(tables["agg_users"], ordered=False),
        "insurance_penetration": reports.insurance_penetration(tables["map_insur"], agg_trans, ordered=False),
        "market_expansion": reports.market_expansion(agg_trans, ordered=False),
        "state_district_totals": reports.state_district_totals(agg_trans, tables["top_trans"]),
    }
    stored = sinks.publish(spark, job_folder(spark, "publish_case_reports", root), made)
    return stored.withColumnRenamed("table_name", "report_name")


def publish_home_page(spark: SparkSession, root: str) -> DataFrame:
    """Store the home page's figures for all quarters and categories, in an order that makes lookups read little."""
    tables = report_tables(spark, root, "agg_trans", "map_trans", "top_trans")
    page = reports.home_page(tables["agg_trans"], tables["map_trans"], tables["top_trans"])
    order = ["year", "quarter", "panel", "transaction_type"]
    folder = job_folder(spark, "publish_home_page", root)
    sinks.publish(spark, folder, {"home_page": page.repartitionByRange(*order).sortWithinPartitions(*order)})
    return sinks.published(spark, folder)["home_page"]


# Streaming and incremental maintenance.


def _landed_source(root: str, table: str) -> str:
    """Pattern matching the table's Parquet file and any files appended beside it."""
    return f"{root.rstrip('/')}/{table}.parquet*"


def stream_state_period_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stream state transaction deliveries and keep per-state quarterly totals current."""
    folder = job_folder(spark, "stream_state_period_totals", root)
    return deliveries.run_state_period_totals(
        spark,
        _landed_source(root, AGG_FILES),
        tree_prefix("aggregated", TRANSACTION, COUNTRY),
        folder,
        base_path=root,
    )


def stream_extract_map_trans(spark: SparkSession, root: str) -> DataFrame:
    """Stream district transaction deliveries and keep the extracted rows current per path."""
    folder = job_folder(spark, "stream_extract_map_trans", root)
    return deliveries.run_latest_rows(
        spark,
        _landed_source(root, MAP_FILES),
        tree_prefix("map", TRANSACTION, COUNTRY),
        folder,
        base_path=root,
    )


def stream_bad_file_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream user-file deliveries of both trees and alert once per empty or invalid delivery."""
    folder = job_folder(spark, "stream_bad_file_alerts", root)
    sources = {
        tree_prefix("aggregated", USER, COUNTRY): _landed_source(root, AGG_FILES),
        tree_prefix("map", USER, COUNTRY): _landed_source(root, MAP_FILES),
    }
    return deliveries.run_bad_file_alerts(spark, sources, folder, base_path=root)


def upsert_agg_trans_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Keep ``agg_trans`` current from newly landed files, one resumable run at a time."""
    folder = job_folder(spark, "upsert_agg_trans", root)
    return deliveries.run_latest_rows(
        spark,
        _landed_source(root, AGG_FILES),
        tree_prefix("aggregated", TRANSACTION, COUNTRY),
        folder,
        list_key="transactionData",
        metric_key="paymentInstruments",
        base_path=root,
    )
