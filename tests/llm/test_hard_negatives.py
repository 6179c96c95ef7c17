"""Hard negatives against a brute-force version, and packed products against plain ones."""

import numpy as np
import pytest

from ledgerlens.llm.hard_negatives import PackedCandidates, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, v int"


@pytest.mark.parametrize("bound", [0, 1, 7, 256, 40_000, 3_000_000, 60_000_000])
def test_packed_products_are_exact(bound):
    rng = np.random.default_rng(bound)
    rows, anchors = (rng.integers(-bound, bound + 1, (n, 33)) for n in (17, 5))
    rows[0], anchors[0] = bound, -bound
    assert (PackedCandidates(rows, bound).scores(anchors) == anchors @ rows.T).all()


def test_products_beyond_64_bits_are_refused():
    with pytest.raises(ValueError, match="64 bits"):
        PackedCandidates(np.full((2, 4), 1 << 40), 1 << 40)


def brute_force(rows):
    usable = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in rows if v and label is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a in (i for i in usable if i % 10 == 0):
        score = lambda i: int(usable[a][1] @ usable[i][1])
        ranked = sorted((i for i in usable if i != a), key=lambda i: (-score(i), i))
        for p in [i for i in ranked if usable[i][0] == usable[a][0]][:5]:
            able = [i for i in ranked if usable[i][0] != usable[a][0] and 30 * score(p) <= 100 * score(i) <= 90 * score(p)]
            out += [(a, p, r, n, score(p), score(n)) for r, n in enumerate(able[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("part, group", [(16_384, 2_048), (60, 7)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, part, group):
    from ledgerlens.llm import hard_negatives as module

    monkeypatch.setattr(module, "PART_ROWS", part)
    monkeypatch.setattr(module, "GROUP_ANCHORS", group)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8)) / 3
    rows = [(i, (centres[i % 4] + rng.normal(size=8) / 8).tolist(), int(i % 5)) for i in range(300)]
    # made-up odd rows: repeated vectors, negative ids, and rows that take no part
    rows += [(i, rows[i % 7][1], 1) for i in range(300, 340)] + [(-10, rows[0][1], 0)]
    rows += [(400, None, 1), (410, [1.0] * 7 + [None], 1), (420, [float("nan")] * 8, 1), (430, [float("inf")] * 8, 1), (440, rows[0][1], None), (450, [], 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = hard_negatives(table.union(table.limit(50)), lambda i: i % 10 == 0)
    expected = brute_force(rows)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_empty_and_lonely_rows_give_nothing(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), lambda i: i % 10 == 0).count() == 0
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, None, None)], SCHEMA)
    assert hard_negatives(one, lambda i: i % 10 == 0).count() == 0
