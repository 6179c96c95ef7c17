"""What was known when, refreshed reports, region suggestions, postal codes, document fields and clean device files."""

import datetime as dt
import json
import random

import pytest
from conftest import docs_frame

from ledgerlens.functions.json_fields import fields
from ledgerlens.operators import extract as ex
from ledgerlens.operators import regions
from ledgerlens.plans import history, reports
from ledgerlens.sources import landed, scans

PREFIX = "aggregated/transaction/country/c"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _file(state, year, quarter, day, *amounts):
    """A made-up delivery with one payment type for each amount."""
    items = [{"name": name, "paymentInstruments": [{"count": 1, "amount": a}]} for name, a in zip("xyz", amounts)]
    return (f"{PREFIX}/state/{state}/{year}/{quarter}.json", dt.datetime(2024, 1, day), json.dumps({"data": {"transactionData": items}}))


def _log(spark, rows):
    return landed.state_tree_files(spark.createDataFrame(rows, "path STRING, modified_at TIMESTAMP, content STRING"), PREFIX)


def test_first_growth_uses_what_was_known(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [
        ("a", 2023, 1, "x", 1, 100.0, day(1), day(5)), ("a", 2023, 1, "x", 1, 50.0, day(5), None),
        ("a", 2023, 2, "x", 1, 120.0, day(3), None), ("a", 2023, 3, "x", 1, 120.0, day(2), None), ("a", 2023, 3, None, 1, 1.0, day(2), None),
    ]
    schema = "state STRING, year INT, quarter INT, transaction_type STRING, transaction_count BIGINT, transaction_amount DOUBLE, valid_from TIMESTAMP, valid_to TIMESTAMP"
    assert _rows(history.first_published_growth(spark.createDataFrame(rows, schema))) == [
        ("a", "x", 2023, 1, day(1), None, "Declining", None, "Declining"),
        ("a", "x", 2023, 2, day(3), 20.0, "Growing", 140.0, "Growing"),
        ("a", "x", 2023, 3, day(2), 20.0, "Growing", 0.0, "Stable"),
        ("a", None, 2023, 3, day(2), None, "Declining", None, "Declining"),
    ]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_region_suggestions_equal_all_pairs(spark):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abé") for _ in range(n))
    states = sorted({word(rng.randrange(0, 9)) for _ in range(150)} | {"north-&-south", "north and south"})
    names = sorted({word(rng.randrange(0, 10)) for _ in range(150)} | {"North  & SOUTH!", "Nrth and Sout", "&", "elsewhere"})
    features = spark.createDataFrame([(n, None) for n in names + names[:9]] + [("mapped", "x"), (None, None)], "display_name STRING, state_key STRING")
    plain = lambda s: " ".join("".join(c if c.isalnum() else " " for c in s.lower().replace("&", " and ")).split())
    expected = []
    for name in names:
        distance = {s: edits(plain(name), plain(s)) for s in states}
        least = min(distance.values())
        expected += [(name, s, d) for s, d in distance.items() if d == least] if least <= 2 else [(name, None, None)]
    got = regions.suggest_region_keys(features, spark.createDataFrame([(s,) for s in states + states[:5] + [None]], "state STRING"))
    assert _rows(got) == sorted(expected, key=str)


def test_state_postal_codes_read_only_their_list(spark):
    entry = lambda code, count, amount: {"entityName": code, "metric": {"count": count, "amount": amount}}
    doc = lambda data: json.dumps({"data": data})
    docs = docs_frame(spark, [
        ("s", 2023, 1, doc({"pincodes": [entry("007", 1, 2.0), entry("007", 2, None), entry(None, 1, 1.0)], "districts": [{"broken": 1}]})),
        ("s", 2023, 2, doc({"pincodes": [entry("007", None, 3.0)]})), ("t", 2023, 1, doc({"pincodes": [entry("007", 5, 5.0)]})), ("t", 2023, 2, doc({"pincodes": None})),
    ])
    got = _rows(reports.state_postal_codes(ex.extract_state_postal_codes(docs)))
    assert got == [("s", "007", 2, 3, 5.0), ("s", None, 1, 1, 1.0), ("t", "007", 1, 5, 5.0)]
    with pytest.raises(Exception, match="missing_key"):
        ex.extract_state_postal_codes(docs_frame(spark, [("s", 2023, 1, doc({"pincodes": [{"entityName": "1"}]}))])).collect()


def test_fields_of_documents():
    text = '{"a": [{"b": 1, "c": null}, {"b": "x"}, 2, [{"d": true}]], "data": {"hoverData": {"one.two": {"n": 1.5}, "three": {}}}, "a b": {}}'
    assert fields(text, frozenset(["data.hoverData"])) == {
        ("a", "array"), ("a[].b", "number"), ("a[].b", "string"), ("a[].c", "null"), ("a[][].d", "boolean"), ("data", "object"),
        ("data.hoverData", "object"), ("data.hoverData.*", "object"), ("data.hoverData.*.n", "number"), ("a b", "object"),
    }
    assert [fields(t) for t in ("", "{", "{} {}", "[NaN]", "3", "[" * 100_000, "[" + "9" * 5_000 + "]")] == [set()] * 7


def test_device_totals_of_clean_files(spark):
    totals = {"registeredUsers": 30, "appOpens": 90}
    doc = lambda devices: json.dumps({"data": {"aggregated": totals, "usersByDevice": devices}})
    docs = docs_frame(spark, [
        ("s", 2022, 1, doc([{"brand": "One", "count": 10, "percentage": 0.5}, {"brand": None, "count": 20}])), ("s", 2022, 3, doc(None)), ("s", 2022, 4, doc([])),
    ])
    assert _rows(ex.extract_device_totals(docs)) == [("s", 2022, 1, "One", 10, 90, 30, 90), ("s", 2022, 1, None, 20, 90, 30, 90)]


def test_region_features_without_a_name(spark):
    features = [{"properties": {"NAME_1": "North"}}, {"properties": {"NAME_1": None}}, {"properties": {}}, {}]
    rows = [("b/x.geojson", dt.datetime(2024, 1, 2), json.dumps({"features": features})), ("b/x.geojson", dt.datetime(2024, 1, 1), "{"), ("b/x.txt", dt.datetime(2024, 1, 1), "")]
    got = scans.scan_region_features(spark.createDataFrame(rows, "path STRING, modified_at TIMESTAMP, content STRING"))
    assert [tuple(r) for r in got.orderBy("feature_index").collect()] == [("b/x.geojson", i, "North" if not i else None) for i in range(4)]
