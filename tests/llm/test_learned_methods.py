"""Jobs that learn or approximate, measured on held-out rows or against brute force."""

import time
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import jobs, main_text, neighbours, toxicity


def test_toxicity_on_held_out_documents(spark, data_dir):
    scores = jobs.toxicity_scores(spark, f"{data_dir}/sf0.1").filter("held_out")
    found = scores.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").collect()
    toxic, clean = [[r for r in found if r.toxic == y] for y in (1, 0)]
    assert np.mean([r.predicted for r in toxic]) > 0.8
    assert np.mean([r.predicted for r in clean]) < 0.02


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a text", 0), (2, None, None), (None, "", 1)], "doc_id long, text string, toxic int")
    clean = toxicity.train(docs.filter("toxic = 0"))
    assert [r.score for r in toxicity.score(docs, clean).collect()] == [0.0] * 3
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0))).count() == 0


PAGE = """<html><head><title>T</title><script>if (a < b) "<p>no</p>"</script></head><body><header><h2>Site name</h2></header>
<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News today</a></li></ul></nav><div class="cookie-notice">We use cookies, do you agree?</div>
{open}<h1>Fish &amp; chips</h1><p>The first   paragraph has <b>several</b> words in&nbsp;it, and then some more.<p>The second one<br>is not closed and has words as well.
<div class="ad">Buy this now!</div><p>Last &lt;words&gt; of the text, which end here.</p>{close}<section id="comments"><p>I disagree with all of this, said a reader.</p></section>
<aside>Related things to read</aside><form>Your name <input></form><footer>Copyright, imprint and terms</footer>"""
TEXT = (
    "Fish & chips\n\nThe first paragraph has several words in it, and then some more.\n\nThe second one is not closed and has words as well."
    "\n\nLast <words> of the text, which end here."
)


@pytest.mark.parametrize("marks", [("<article>", "</article>"), ("<div>", "</div>"), ("<main><div>", "</div></main>")])
def test_main_text_of_made_up_page(marks):
    assert main_text.main_text(PAGE.format(open=marks[0], close=marks[1]), main_text.Weights()) == TEXT


@pytest.mark.parametrize("wrapper", ['<div class="content-sidebar-wrap">{}</div>', "<form action=/>{}</form>", '<form><div class="has-sidebar sidebar">{}</div></form>'])
@pytest.mark.parametrize("marks", [("<article>", "</article>"), ('<article class="post comments-open">', "</article>"), ("<div>", "</div>")])
def test_main_text_in_marked_wrapper(wrapper, marks):
    """Wrappers named after a sidebar, comments or a form around the whole page keep their article, and its extras stay out."""
    page = PAGE.format(open=marks[0], close=marks[1])
    head, body = page.split("<body>")
    body = body.replace("<form>Your name <input></form>", "")
    assert main_text.main_text(f"{head}<body>{wrapper.format(body)}", main_text.Weights()) == TEXT


def test_main_text_beside_long_comments():
    comments = "".join(f'<li class="comment"><article class="comment-body"><p>{"I disagree with this. " * 20}</p></article></li>' for _ in range(5))
    page = PAGE.format(open='<article class="post">', close=f'</article><div id="comments"><ol>{comments}</ol></div>')
    assert main_text.main_text(page, main_text.Weights()) == TEXT


WORDS = "These are words of an article. " * 9


@pytest.mark.parametrize("part, text", [
    ('<svg class="i"/><p>After a drawing.</p>', "After a drawing."), ("<svg><text>drawn</text></svg><p>After.</p>", "After."),
    ('<h2 id="related-work">Related work</h2>', "Related work"), ('<h2 id="cookies" class="menu">Cookies</h2>', "Cookies"), ('<p class="share-price">Ten.</p>', "Ten."),
    ("<p>Before</p><button>Press", "Before\n\nPress"), ('<p class="text advert">Buy!</p><p>End.</p>', "End."),
])
def test_articles_keep_their_parts(part, text):
    page = f'<article><p>{WORDS}</p>{part}</article><div id="comments"><p>{WORDS}</p></div>'
    assert main_text.main_text(page, main_text.Weights()) == f"{WORDS.strip()}\n\n{text}"


@pytest.mark.parametrize("page", ["<div>" * 50_000 + WORDS, f"<div>{WORDS}" * 50_000, "<article>x" * 50_000, "<div>" * 20_000 + "</section>x" * 30_000, "<button>x" * 50_000])
def test_deeply_nested_pages_take_little_time(page):
    begin = time.process_time()
    main_text.main_text(page, main_text.Weights())
    assert time.process_time() - begin < 4


def test_main_text_of_pages(spark, data_dir):
    import re

    pages = spark.read.parquet(f"{data_dir}/odd/pages.parquet").withColumn("text", F.lit(1))
    html = {r.page_id: r.html or "" for r in pages.collect()}
    found = main_text.extract(pages).collect()
    assert len(found) == pages.count()
    for r in found:
        article = re.search(r"<article>(.*?)(?:</article>|$)", html[r.page_id], re.S)
        parts = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        parts = [" ".join(unescape(re.sub(r"<[^>]*>?", "", part.replace("<br>", " "))).split()) for part in parts]
        assert r.text == "\n\n".join(part for part in parts if part) and r.n_chars == len(r.text)
    assert main_text.extract(pages.limit(0)).count() == 0


def test_hilbert_neighbours_are_adjacent():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = grid[np.argsort(neighbours.hilbert_key(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding", F.lit(0).alias("rank"))
    width = len(vectors.first().embedding)
    odd = [(10_000_000 + i, v, 0) for i, v in enumerate([None, [0.0] * width, [float("nan")] * width, [None] + [1.0] * (width - 1), *[[1.0] * width] * 9])]
    odd.append((10_000_050, [1.0] * width, 0))
    vectors = vectors.unionByName(spark.createDataFrame(odd, vectors.schema))
    usable = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    ids, x = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for r in neighbours.nearest(vectors, lambda v: v % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == {i for i in ids.tolist() if i % 50 == 0}
    hits = 0
    for query, near in found.items():
        score = unit @ unit[ids == query][0]
        best = [int(ids[i]) for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != query][:5]
        hits += len(set(best) & {v for v, _ in near})
        assert len(near) == 5 and all(abs(score[ids == v][0] - s) < 1e-9 for v, s in near)
    assert hits / (5 * len(found)) >= 0.9
    assert [v for v, _ in found[10_000_050]] == [10_000_004 + i for i in range(5)]
    assert neighbours.nearest(vectors.limit(0), lambda v: v % 50 == 0).count() == 0


@pytest.mark.parametrize("distinct, copies", [(3, 1), (15, 1), (60, 1), (4, 50)])
def test_nearest_of_few_vectors(spark, distinct, copies):
    """Few distinct vectors are all compared: every result is that of brute force."""
    x = np.random.default_rng(distinct).normal(size=(distinct, 16))
    table = spark.createDataFrame([(i, x[i % distinct].tolist()) for i in range(distinct * copies)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, lambda v: v < 5, k=60 if copies > 1 else 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for query in range(min(5, distinct * copies)):
        score = np.round(unit @ unit[query % distinct], 12)[np.arange(distinct * copies) % distinct]
        best = [i for i in np.lexsort((np.arange(len(score)), -score)).tolist() if i != query]
        assert found[query] == best[: 60 if copies > 1 else 5]
