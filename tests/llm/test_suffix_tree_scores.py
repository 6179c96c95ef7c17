"""Language scores: counts against brute force, probabilities that add up, and held-out texts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import suffix_tree_scores as model

LEARNED = lambda doc_id: F.crc32(doc_id.cast("string")) % 7 != 2


def tokens(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def test_counts_and_base_scores_equal_brute_force(spark, data_dir, monkeypatch):
    monkeypatch.setattr(model, "SLICE_BYTES", 40_000)
    monkeypatch.setattr(model, "BUCKET_TOKENS", 5_000)
    # made-up odd rows: null and blank texts, repeated rows, a long text, single letters
    odd = [(-1, None, 1), (-2, "", 1), (-3, " \t\n ", 1), (-4, "x Y x", 1), (-4, "x Y x", 1), (-5, "word " * 30_000, 1), (-6, "é É", 1), (None, "no id", 1)]
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").selectExpr("doc_id", "text", "1 as n_tokens").limit(300)
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string, n_tokens int")).withColumn("held", ~F.coalesce(LEARNED(F.col("doc_id")), F.lit(True))).checkpoint()
    rows = docs.collect()
    seen = Counter(t for r in rows if not r.held for t in tokens(r.text))
    n, v = sum(seen.values()), len(seen)
    expected = sorted(
        (str(r.doc_id), not r.held, len(tokens(r.text)), sum(seen[t] > 0 for t in tokens(r.text)), n, round(sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in tokens(r.text)), 6))
        for r in rows
    )
    found = model.language_scores(docs, LEARNED).collect()
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_probabilities_add_up_and_contexts_matter(spark):
    # made up: two languages of three words each, so the word before tells much about the next
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice([["ab", "cd", "ef"], ["gh", "ij", "kl"]][i % 2], 20)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = model.encode_slices(docs.withColumn("learned", F.lit(True)))
    tree = model.SuffixTree(encoded)
    after = [{(r.context, r.word): r.p for r in level.collect()} for level in tree.after]

    def probability(length, context, word):
        if length == 0 or (context, word) in after[length]:
            return after[length].get((context, word), 1 / (tree.n + tree.v + 1))
        level = tree.contexts[length - 1]
        share = model.DISCOUNT * level.kinds[context] / level.n[context] if level.kept[context] else 1
        return share * probability(length - 1, level.suffix[context], word)

    words = [word for _, word in after[0]] + ["never seen"]
    assert len(words) == 8
    for length, level in enumerate(tree.contexts, 1):
        assert np.allclose([sum(probability(length, c, w) for w in words) for c in range(len(level.names))], 1, atol=1e-9)
    assert 6 <= sum(c.kept.sum() for c in tree.contexts) < 40  # one context for each word, and few of the longer ones, which tell no more
    scores = model.language_scores(docs, lambda i: i % 5 != 0).filter("not learned").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    # one of six words begins a text; after each, one of three follows 19 times in 20, or the end
    expected = math.log10(6) + 19 * math.log10(3 * 20 / 19) + math.log10(20)
    assert scores[0] / scores[2] == pytest.approx(-expected / 21, abs=0.01)
    assert scores[1] / scores[2] < -0.7


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert model.language_scores(empty, LEARNED).count() == 0
    found = model.language_scores(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), lambda i: i < 0).first()
    assert (found.n_tokens, found.n_known, found.train_tokens, found.base_score) == (3, 0, 0, 0.0)


def test_held_out_documents_score_above_their_base(spark, data_dir):
    scores = model.language_scores(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"), LEARNED).filter("not learned")
    better, n, gain = scores.agg(F.count_if(F.expr("score > base_score")), F.count("*"), F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()
    assert better >= 0.97 * n and gain > 0.2


def test_rare_words_keep_their_own_contexts(spark):
    # made up: 400 word pairs with equal endings, each word too rare to stand out; only the word itself tells the next
    rng = np.random.default_rng(5)
    texts = [" ".join(f"a{i}xy b{i}xy" for i in rng.integers(0, 400, 20)) for _ in range(1000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = model.language_scores(docs, lambda i: i % 5 != 0).filter("not learned").agg(F.sum("score"), F.sum("n_tokens")).first()
    # 20 of 41 tokens can only be told by how often they occur, and the others follow from the word before
    assert scores[0] / scores[1] == pytest.approx(-20 * math.log10(400 * 41 / 20) / 41, abs=0.1)


def test_large_rows_are_written_a_few_at_a_time(spark):
    rows = spark.range(40, numPartitions=1).select("id", F.expr("randstr(2000000, 1)").alias("text"))
    path = model.stored(rows, "large-rows", **model.LARGE_ROWS).inputFiles()[0]
    groups = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert groups.num_rows == 40 and max(groups.row_group(i).num_rows for i in range(groups.num_row_groups)) <= 16
