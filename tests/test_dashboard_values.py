"""Category totals, the map's region match and delivery lags on small made-up tables with worked-out answers."""

import datetime as dt

import pytest

from ledgerlens.operators import regions
from ledgerlens.plans import quality, reports

TRANS = "state STRING, year INT, quarter INT, transaction_type STRING, transaction_count BIGINT"


def test_category_totals_take_one_quarter(spark):
    rows = [
        ("a", 2023, 2, "merchant payments", 40_000_000_000),
        ("b", 2023, 2, "merchant payments", 2),
        ("a", 2023, 2, "others", None),
        ("a", 2023, 1, "others", 7),
        ("a", 2022, 2, "merchant payments", 5),
    ]
    got = reports.category_totals(spark.createDataFrame(rows, TRANS), 2023, 2).collect()
    assert {r.transaction_type: (r.total_count, r.type_label, r.count_label) for r in got} == {
        "merchant payments": (40_000_000_002, "Merchant Payments", "40,000,000,002"),
        "others": (None, "Others", None),
    }


@pytest.fixture()
def keyed(spark):
    features = [("m.geojson", 0, "North"), ("m.geojson", 1, "north"), ("m.geojson", 2, None), ("m.geojson", 3, "Far East")]
    names = [("North", "north-&-hill"), ("The North", "north-&-hill"), ("Far East", "far east")]
    return regions.lookup_region_key(
        spark.createDataFrame(features, "path STRING, feature_index INT, display_name STRING"),
        spark.createDataFrame(names, "display_name STRING, state_key STRING"),
    )


def test_region_keys_match_exact_names(keyed):
    assert {r.feature_index: r.state_key for r in keyed.collect()} == {0: "north-&-hill", 1: None, 2: None, 3: "far east"}


def test_map_keeps_matched_regions_only(spark, keyed):
    totals = spark.createDataFrame([("north-&-hill", 5, 2.5), ("south", 1, 1.0)], "state STRING, total_transactions BIGINT, total_amount DOUBLE")
    got = [tuple(r) for r in regions.attach_region_metrics(totals, keyed).collect()]
    assert got == [("m.geojson", 0, "North", "north-&-hill", 5, 2.5)]


def test_unmapped_regions_name_both_sides(spark, keyed):
    states = spark.createDataFrame([("North-&-Hill",), ("South",), ("South",), (None,)], "state STRING")
    got = sorted((r.side, r.name or "", r.feature_index) for r in regions.unmapped_regions(states, keyed).collect())
    assert got == [
        ("feature_without_data", "", 2),
        ("feature_without_data", "Far East", 3),
        ("feature_without_data", "north", 1),
        ("state_without_feature", "South", None),
    ]


def test_delivery_lag_counts_first_deliveries(spark):
    tree = "aggregated/transaction/country/{}/state/{}/{}.json"
    at = lambda *day: dt.datetime(*day, tzinfo=dt.timezone.utc)
    files = [
        (tree.format("avalora", "a", "2020/4"), at(2021, 1, 3, 12)),
        (tree.format("avalora", "a", "2020/4"), at(2022, 1, 1)),  # a revision, not a first delivery
        (tree.format("avalora", "b", "2020/4"), at(2021, 2, 15)),
        (tree.format("avalora", "a", "2020/1"), at(2020, 3, 31)),
        (tree.format("elsewhere", "a", "2020/4"), at(2021, 1, 1)),
        ("aggregated/transaction/country/avalora/notes.txt", at(2021, 1, 1)),
    ]
    got = quality.delivery_lag_summary(spark.createDataFrame(files, "path STRING, modified_at TIMESTAMP"), "avalora", late_after_days=30)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("aggregated", "transaction", 2020, 1, 1, -1.0, -1.0, 0),
        ("aggregated", "transaction", 2020, 4, 2, 2.5, 45.0, 1),
    ]
