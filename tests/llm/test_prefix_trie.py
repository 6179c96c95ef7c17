"""The conversation trie against a brute-force version, with parts small enough to cut every list."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlens.llm import list_ranking
from ledgerlens.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string"


def brute_force(talks):
    members = defaultdict(set)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = []
    for node, convs in members.items():
        subtree, leaves, saved = [node], 0, 0
        while subtree:
            x = subtree.pop()
            leaves += not children[x]
            saved += (len(members[x]) - 1) * len(x[-1][1]) if x else 0
            subtree += children[x]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations: shared beginnings, many copies of one, a very long one, empty and null texts, and some without turns."""
    rng = random.Random(5)
    talks = {c: [("user", f"t{rng.randrange(3)}é") for _ in range(rng.randrange(1, 7))] for c in range(-20, 180)}
    talks |= {c: [("user", "same"), ("assistant", "")] for c in range(200, 320)}
    talks |= {400: [("user", "x")] * 300, 401: [("user", "x")] * 150 + [("user", "")], 402: [("", "")]}
    return talks | {c: [] for c in range(500, 505)}


@pytest.mark.parametrize("part, last", [(500_000, 20_000), (150, 400)])
def test_trie_equals_brute_force(spark, monkeypatch, talks, part, last):
    monkeypatch.setattr(list_ranking, "LAST_ROWS", last)
    monkeypatch.setattr(list_ranking.parts_for, "__defaults__", (part,))
    rows = [(c, None if not i else i, r or None, t or None, 1, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows + [(None, 1, "user", "left out", 1, "x")], SCHEMA), ids)
    found = found.checkpoint()
    assert sorted((tuple(r)[:8] for r in found.collect()), key=str) == brute_force(talks)
    places = sorted(x for r in found.collect() for x in (r.tour_enter, r.tour_exit))
    assert places == list(range(2 * found.count()))


def test_no_conversations_and_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(empty).count() == 0
    only = conversation_trie(empty, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(3, 0, None, 2, 0, 1, 0)]
    assert only[0].ends_sha256 == hashlib.sha256(b"3,7").hexdigest()


def test_list_ranking_of_a_scattered_list(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "LAST_ROWS", 300)
    order = list(range(1_000))
    random.Random(2).shuffle(order)
    rows = [(a, a % 3, b, None if b is None else b % 3, i) for i, (a, b) in enumerate(zip(order, [*order[1:], None]))]
    found = list_ranking.rank_list(spark.createDataFrame(rows, "key long, step long, to_key long, to_step long, w long"), ["w"])
    assert sorted((r.key, r.w) for r in found.collect()) == sorted((a, i * (i - 1) // 2) for i, a in enumerate(order))
