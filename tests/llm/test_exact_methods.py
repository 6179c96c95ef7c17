"""Jobs with one right answer, against brute-force versions on small tables, odd rows included."""

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import chat_format, exact_dedup, mixing, near_dedup, packing, repeated_passages, token_store

SCHEMA = "doc_id long, text string, source string, component_id string"
LONG = "A sentence that is repeated often. " * 40


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    """Documents of the smallest and the odd tables, and made-up rows: nulls, empty texts, ties, repeated rows, long texts."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}/documents.parquet").selectExpr("doc_id", "text", "source")
    made_up = [
        (-1, None, None), (-2, "", "x"), (-3, "a", None), (-4, "A", "x"), (-5, "one two three", "x"), (-6, "One  two\tthree", "x"), (-7, LONG, "x"),
        (-8, "x" + LONG, "x"), (-9, "é" * 900, "z"), (-10, "é" * 900 + "!", "z"), (-11, "   ", "x"), (-12, "tail \n  \n x  ", "x"),
        (-13, "<|endoftext|> and  more   spaces  here  \n", "x"), (-14, "word " * 3000, "y"), (-14, "word " * 3000, "y"),
    ]
    made_up = spark.createDataFrame(made_up, "doc_id long, text string, source string")
    odd = read("odd").selectExpr("doc_id + 100000 as doc_id", "text", "source").limit(150)
    both = read("sf0.001").unionByName(odd).unionByName(made_up).selectExpr("*", "source as component_id").checkpoint()
    return both


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "", r.source) for r in docs.collect()]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for doc, text, _ in rows:
        groups[ascii_lower(text)].append(doc)
    expected = sorted((d, max(groups[k]), len(groups[k]), d == max(groups[k]), hashlib.sha256(k.encode()).hexdigest()) for d, t, _ in rows for k in [ascii_lower(t)])
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == expected
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.drop_duplicates(empty).count() == 0


def test_chunks_rebuild_the_text():
    text = "Some words. " * 500 + "x" * 20000
    assert "".join(re.findall(exact_dedup.CHUNK, text)) == text


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, rows, empty):
    sets, owner = [shingle_set(t) for _, t, _ in rows], list(range(len(rows)))

    def root(i):
        while owner[i] != i:
            i = owner[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                owner[root(i)] = root(j)
    least = defaultdict(lambda: float("inf"))
    for i, (doc, _, _) in enumerate(rows):
        least[root(i)] = min(least[root(i)], doc)
    expected = sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _, _) in enumerate(rows))
    assert sorted(map(tuple, near_dedup.near_groups(docs).collect())) == expected
    assert near_dedup.near_groups(empty).count() == 0
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {c for _, _, c in expected}


def test_large_group_of_near_copies(spark):
    """Copies that differ in a few words, some too different from the first one, still form their true groups."""
    rng, base = np.random.default_rng(3), [f"w{i}" for i in range(120)]
    made_up = []
    for i in range(300):
        words = list(base)
        for at in rng.choice(120, rng.integers(0, 5), replace=False):
            words[at] = f"n{i}x{at}"
        made_up.append((i, " ".join(words), None))
    table = spark.createDataFrame(made_up, "doc_id long, text string, source string")
    test_near_duplicates(table, made_up, table.limit(0))


def test_repeated_passages(docs, rows, empty):
    length, seen, expected = 400, defaultdict(int), []
    texts = [(d, t.encode()) for d, t, _ in rows]
    for _, raw in texts:
        for i in range(len(raw) - length + 1):
            seen[hash(raw[i : i + length])] += 1
    for doc, raw in texts:
        gone = np.zeros(len(raw) + 2, int)
        for i in range(len(raw) - length + 1):
            if seen[hash(raw[i : i + length])] > 1:
                gone[i + 1] += 1
                gone[i + length + 1] -= 1
        gone = np.cumsum(gone)[1:-1] > 0 if len(raw) else np.zeros(0, bool)
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone]) if len(raw) else b""
        expected.append((doc, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    found = repeated_passages.without_repeats(docs, length).drop("kept").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert repeated_passages.without_repeats(empty).count() == 0


def test_repeats_in_long_texts(spark, monkeypatch):
    """Texts many times longer than a window, which repeat stretches of themselves and of each other across its edges."""
    rng = np.random.default_rng(9)
    noise = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    long, shared = noise(30_000), noise(5_000)
    made_up = [
        (1, long, None), (2, noise(777) + long[2_000:9_000] + noise(50) + shared, None), (3, shared[:4_000] + noise(3_100) + shared[100:] + "é" * 900, None),
        (4, "ab" * 6_000, None), (5, noise(2_999), None), (6, noise(3_000), None), (7, shared[:399], None), (8, "", None),
    ]
    monkeypatch.setattr(repeated_passages, "WINDOW_BYTES", 3_000)
    table = spark.createDataFrame(made_up, "doc_id long, text string, source string")
    test_repeated_passages(table, made_up, table.limit(0))


def test_memory_for_a_very_long_text():
    text = pa.array([np.random.default_rng(1).integers(97, 123, 40_000_000, np.uint8).tobytes().decode()])
    repeated_passages.anchors(text.slice(0, 0), 400)
    tracemalloc.start()
    _, first, last, *_ = repeated_passages.anchors(text, 400)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (first[0], last[-1]) == (0, 40_000_000 - 400) and (first[1:] == last[:-1] + 1).all()
    assert most < 400_000_000


def test_line_shared_by_many_documents(spark, monkeypatch):
    """A line with other text around it in each document, some of which share more: right results, and no task holds all its contexts."""
    rng, most = np.random.default_rng(5), 300_000
    noise = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    line, more = noise(250), noise(400)
    made_up = [(i, noise(500) + line + (more[: i % 400] if i % 4 == 0 else "") + noise(500), None) for i in range(1_500)]

    def limited(contexts, length):
        assert sum(len(c[2]) for c in contexts) <= most
        return context_strings(contexts, length)

    context_strings = repeated_passages.context_strings
    table = spark.createDataFrame(made_up, "doc_id long, text string, source string").repartition(12).checkpoint()
    for name, value in {"context_strings": limited, "SORT_BYTES": 100_000, "CROWD": 100, "CUT_CONTEXTS": 200, "PART_STRINGS": 20_000}.items():
        monkeypatch.setattr(repeated_passages, name, value)
    test_repeated_passages(table, made_up, table.limit(0))


def encode_all(rows, end_id):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [(d, tokenizer.encode(t, add_special_tokens=False).ids + [end_id], s) for d, t, s in rows]


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_token_files(spark, docs, rows, empty, scratch):
    token_store.write_token_ids(docs, f"{scratch}/ids", TOKENIZER, 2)
    start, expected = 0, []
    for doc, ids, _ in sorted(encode_all(rows, 2), key=lambda r: r[0]):
        expected.append((doc, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_store.token_index(spark, f"{scratch}/ids").collect())) == sorted(expected)
    one = token_store.read_token_ids(spark, f"{scratch}/ids", [-5]).collect()
    assert [r.ids for r in one] == [ids for d, ids, _ in encode_all(rows, 2) if d == -5]
    token_store.write_token_ids(empty, f"{scratch}/none", TOKENIZER, 2)
    assert token_store.token_index(spark, f"{scratch}/none").count() == 0


def test_packing(docs, rows, empty):
    encoded = encode_all(rows, 0)
    pieces = packing.pack(docs, TOKENIZER).collect()
    by_sequence, by_doc, source = defaultdict(list), defaultdict(list), {d: s for d, _, s in rows}
    for p in pieces:
        by_sequence[p.sequence_id].append(p)
        by_doc[p.doc_id].append(p)
    total, texts = sum(len(i) for _, i, _ in encoded), {d: i for d, i, _ in encoded}
    assert len(by_sequence) == -(-total // 1024)
    shares = defaultdict(int)
    for _, ids, s in encoded:
        shares[s] += len(ids) / total
    for number, parts in by_sequence.items():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        filled = sum(p.length for p in parts)
        assert filled == 1024 or number == max(by_sequence)
        for s, share in shares.items():
            if share * 1024 >= 4 and filled == 1024 and share < 1:
                assert abs(sum(p.length for p in parts if source[p.doc_id] == s) - share * 1024) <= 4
    for doc, parts in by_doc.items():
        ids, times = texts[doc], sum(d == doc for d, _, _ in rows)
        assert sum(p.length for p in parts) == len(ids) * times
        for p in parts:
            assert p.doc_tokens == len(ids) and p.ids_crc32 == checksum(ids[p.start : p.start + p.length])
    assert packing.pack(empty, TOKENIZER).count() == 0


def test_packing_of_many_small_sources(spark):
    """Sources too small for a quota advance together: each sequence mixes many, and each tenth of the sequences has its share of every source."""
    made_up = [(600 * i + s, f"word {i} of {s} " * 3, f"s{s}") for s in range(600) for i in range(20)]
    pieces = packing.pack(spark.createDataFrame(made_up, "doc_id long, text string, source string").repartition(5), TOKENIZER).collect()
    last, sources, tenths = max(p.sequence_id for p in pieces), defaultdict(set), defaultdict(int)
    for p in pieces:
        sources[p.sequence_id].add(p.doc_id % 600)
        tenths[p.doc_id % 600, 10 * p.sequence_id // (last + 1)] += p.length
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    assert all(len(s) >= 20 for number, s in sources.items() if number < last)
    assert len(tenths) == 6_000


def test_mixing(docs, rows, empty):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t))
    sizes = defaultdict(int)
    for _, text, s in rows:
        sizes[s] += size(text)
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weights, budget, target, free = dict(zip(names, [5, 2, 1] * len(names))), 1.5 * sum(sizes.values()), {}, set(names)
    while True:
        level = (budget - sum(target.values())) / sum(weights[s] for s in free)
        over = {s for s in free if weights[s] * level > 2 * sizes[s]}
        if not over:
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        free -= over
    target |= {s: weights[s] * level for s in free}
    found = mixing.mix_sizes(docs).collect()
    source, text = {d: s for d, _, s in rows}, {d: t for d, t, _ in rows}
    taken, longest = defaultdict(int), defaultdict(int)
    for r in found:
        s = source[r.doc_id]
        assert r.size == size(text[r.doc_id]) and r.source_size == sizes[s] and r.target == pytest.approx(target[s])
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 2 * r.size
        taken[s] += r.taken
        longest[s] = max(longest[s], r.size)
    assert len(found) == len(rows)
    for s in names:
        assert abs(taken[s] - target[s]) <= longest[s]
    again = mixing.mix_sizes(docs.repartition(3)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and sum(size(r.text or "") for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_sizes(empty).count() == mixing.mix_documents(empty).count() == 0


def test_chat_examples(spark, data_dir):
    """Round trip; the control strings and roles are made up for the test."""
    turns = spark.read.parquet(f"{data_dir}/sf0.001/conversations.parquet").select("conv_id", "turn", "role", "text")
    control = "<|im_end|>\n<|im_start|>assistant\nok <|| <||| <"
    made_up = [(-1, 0, "user", control), (-1, 1, "assistant", control), (-2, 0, None, None), (-3, 0, "a\nb\\n\\", "|x"), (None, None, "assistant", ""), (-4, 0, "assistant", "hi"), (-4, 1, "user", "end <")]
    turns = turns.unionByName(spark.createDataFrame(made_up, turns.schema)).withColumn("example", turns.turn)
    talks = defaultdict(list)
    for r in turns.collect():
        talks[r.conv_id].append((-1 if r.turn is None else r.turn, r.role or "", r.text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = {}
    for conv, said in talks.items():
        said.sort()
        replies = "".join(t for _, role, t in said if role == "assistant")
        expected[conv] = (len(said), digest("".join(f"{r}\n{t}\n" for _, r, t in said)), len(replies), digest(replies))
    examples = chat_format.chat_examples(turns)
    found = {r.conv_id: tuple(r)[1:5] for r in chat_format.read_back(examples).collect()}
    assert found == expected
    assert examples.filter("target != ''").count() == sum(role == "assistant" for said in talks.values() for _, role, _ in said)
    assert chat_format.read_back(chat_format.chat_examples(turns.limit(0))).count() == 0


def test_mixing_moves_no_text_by_source(docs):
    plan = mixing.mix_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
