"""Boxes around map regions and the pairs of them that overlap."""

import datetime as dt
import json
import random

import pytest

from ledgerlens.operators import regions
from ledgerlens.sources import scans

BOX = "path STRING, feature_index INT, display_name STRING, west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE"


def test_overlaps_equal_all_pairs(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(250):
        x, y, side = rnd.uniform(-180, 180), rnd.uniform(-90, 90), 2 ** rnd.uniform(-8, 7)
        rows.append((f"f{i % 3}", i, f"r{i}", x, y, x + side * rnd.random(), y + side))
    rows += [("f0", 900 + i, "copy", *rows[i][3:]) for i in range(5)]
    # boxes that only touch, a box in metres, one without an area, one without coordinates
    rows += [("g", i, None, float(i), 0.0, i + 1.0, 1.0) for i in range(4)] + [("g", 7, "far", -2e8, -2e8, 2e8, 2e8), ("g", 8, "line", 0.0, 0.0, 0.0, 9.0), ("g", 9, "none", *[None] * 4)]
    expected = {}
    for a in rows:
        for b in rows:
            if a[:2] < b[:2] and a[3] is not None and b[3] is not None and a[3] < a[5] and b[3] < b[5]:
                width, height = min(a[5], b[5]) - max(a[3], b[3]), min(a[6], b[6]) - max(a[4], b[4])
                if width > 0 and height > 0:
                    smaller = min((r[5] - r[3]) * (r[6] - r[4]) for r in (a, b))
                    expected[a[:3] + b[:3]] = width * height / smaller
    got = [tuple(r) for r in regions.overlapping_regions(spark.createDataFrame(rows, BOX)).collect()]
    assert len(got) == len(expected) > 500
    assert {r[:6]: r[6] for r in got} == pytest.approx(expected)


def test_boxes_of_outlines(spark):
    square = [[[1, 2], [3.5, 2], [3.5, -4e-1], [1, 2]]]
    shapes = [("Polygon", square), ("MultiPolygon", [square, [[[9, 9], [10, 9, 77], [9, 11], [9, 9]]]]), ("Point", [5, 6])]
    features = [{"properties": {"NAME_1": kind}, "geometry": {"type": kind, "coordinates": c}} for kind, c in shapes]
    features += [{"properties": {}, "geometry": None}, {}]
    files = spark.createDataFrame([("a.geojson", dt.datetime(2024, 1, 1), json.dumps({"features": features}))], "path STRING, modified_at TIMESTAMP, content STRING")
    got = [tuple(r)[1:] for r in scans.scan_region_boxes(files).orderBy("feature_index").collect()]
    nothing = (None,) * 5
    assert got == [(0, "Polygon", 1, -0.4, 3.5, 2), (1, "MultiPolygon", 1, -0.4, 10, 11), (2, "Point", 5, 6, 5, 6), (3, *nothing), (4, *nothing)]
