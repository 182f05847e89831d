"""The trained operators: exact parts against brute force, the rest by held-out accuracy.

All texts, labels and pages here are made up for the tests."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import DOCUMENTS, invented_text
from vitrine.llm import block_labeller, layouts, main_text, quality, toxicity
from vitrine.llm.labelled import labelled_sample
from vitrine.llm.page_blocks import page_blocks

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: shouting marks low quality, made-up insults with changing ends mark toxicity."""
    rng, docs, labels = random.Random(4), [], []
    for i in range(900):
        text = invented_text(rng, rng.randint(20, 80))
        low, toxic = i % 4 == 0, i % 3 == 0
        if toxic:
            words = text.split(" ")
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "zorgplim" + rng.choice(["a", "eb", "ic", "od"]))
            text = " ".join(words)
        docs.append((i, text.upper().replace(" ", "!! ") if low else text, "xx", "s", 0))
        labels.append((i, int(not low), int(toxic)))
    docs += [(1000, None, None, None, None), (1001, "", None, None, 0), (None, "ka ba", None, None, 0), (5, docs[5][1], None, None, 0)]
    labels += [(5, 0, 0), (7, None, None), (None, 1, 1), (5000, 1, 1), (8, 3, 3)]
    frame = spark.createDataFrame(docs, DOCUMENTS).withColumns({"label": F.lit("x"), "draw": F.lit(0), "score": F.lit(9)})
    return frame, spark.createDataFrame(labels, LABELS)


def held_out(scores):
    return [r for r in scores if r.doc_id is not None and r.doc_id < 900 and zlib.crc32(str(r.doc_id).encode()) % 3 == 1]


def test_quality_of_held_out_documents(labelled):
    scores = quality.quality_scores(*labelled).collect()
    assert len(scores) == labelled[0].count() and all(0 <= r.score <= 1 for r in scores)
    known = held_out(scores)
    assert len(known) > 200 and np.mean([(r.score >= 0.5) == (r.doc_id % 4 != 0) for r in known]) > 0.98


def test_toxicity_of_held_out_documents(labelled):
    scores = toxicity.toxicity_scores(*labelled).collect()
    assert len(scores) == labelled[0].count() and all(0 <= r.score <= 1 for r in scores)
    known = held_out(scores)
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 == 0) for r in known]) > 0.98
    assert all(e.doc_id % 3 == 0 for r in known if r.score > 0.9 for e in r.evidence[:1])
    assert all(zlib.crc32(str(e.doc_id).encode()) % 3 != 1 for r in known for e in r.evidence)


def test_models_without_rows_or_labels(spark, labelled):
    docs, labels = labelled
    for scores in (quality.quality_scores, toxicity.toxicity_scores):
        assert scores(docs.where("false"), labels).count() == 0
        assert {r.score for r in scores(docs.limit(5), labels.where("false")).collect()} == {0.5}


def test_quality_score_is_a_sparse_dot_product():
    places, values = quality.features("Aa bb bb, 12")
    assert len(set(places)) == len(places) and places[0] == 0 and values[0] == 1
    assert (quality.features("")[0] == [0]).all() and quality.features("x")[0].max() < quality.DIMENSIONS


def test_nearest_examples_are_exact():
    """Neighbours found through common and rare terms together: compare with all cosines."""
    rng = random.Random(6)
    sample = []
    for i in range(700):
        label = i % 2
        words = [f"{'tox' if label and rng.random() < 0.5 else 'all'}word{rng.randrange(12)}" for _ in range(rng.randint(2, 9))]
        sample.append((" ".join([*words, f"own{i}"]), label, i))
    index = toxicity.NeighbourIndex(sample, neighbours=5, least_z=0.5)
    assert 5 < len(index.rows) < len(index.terms) and len(index.weight) > 10
    every = np.zeros((len(index.labels), len(index.terms)))
    place = {i: k for k, i in enumerate(index.ids)}
    for text, _, i in sample:
        if i in place:
            terms, weights = index.vector(text)
            every[place[i], terms] = weights
    for text, _, _ in sample[:150]:
        terms, weights = index.vector(text)
        found, cosines = index.nearest(terms, weights)
        want = np.sort(every[:, terms] @ weights)[::-1][:5]
        assert np.allclose(cosines, want[want > 0])
        assert np.allclose(every[found][:, terms] @ weights, cosines)


def test_rare_words_find_their_examples():
    """Words of a few examples count, however little they tell about a class."""
    rng = random.Random(7)
    sample = [(invented_text(rng, 30) + (" zorgplim" if i % 2 else ""), i % 2, i) for i in range(600)]
    # Made-up insults: one in at most eight toxic examples, one in a single example of another language.
    sample += [(invented_text(rng, 30) + " quorvex", 1, 1000 + i) for i in range(8)] + [("wumpf schlorg nerbel drazz", 1, 2000)]
    index = toxicity.NeighbourIndex(sample)
    _, examples, cosines = index.score("wumpf schlorg nerbel drazz")
    assert index.ids[examples[0]] == 2000 and cosines[0] == pytest.approx(1)
    score, examples, _ = index.score("quorvex")
    assert {index.ids[e] for e in examples} == {i for i in index.ids if 1000 <= i < 1008} and len(examples) > 3 and score > 0.7


def test_gradients():
    """Backpropagation against finite differences."""
    rng = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in block_labeller.new_weights(rng).items()}
    lengths = np.array([5, 3])
    x, labels = rng.normal(size=(5, 2, block_labeller.INPUTS)), rng.integers(0, 2, (5, 2)).astype(float)
    real = np.arange(5)[:, None] < lengths
    x[~real] = 0

    def loss():
        m = block_labeller._margins(weights, x, lengths)
        return (np.logaddexp(0, m) - labels * m)[real].sum() / real.sum()

    found = block_labeller._gradients(weights, x, lengths, labels)
    for name, w in weights.items():
        for at in rng.integers(0, w.size, 5):
            before = w.flat[at]
            w.flat[at] = before + 1e-5
            up = loss()
            w.flat[at] = before - 1e-5
            assert found[name].flat[at] == pytest.approx((up - loss()) / 2e-5, abs=1e-7)
            w.flat[at] = before


def test_page_blocks():
    html = """<!DOCTYPE html><title>no</title><script>var t="</p>";</script><nav class="top-menu">A<li>b<li><a href='>'>c&amp;d</a></nav>
    <p>One <b>two<br>three &lt;<p>four</p></p>5 < 6 <!-- <p>no --><pre> x
      y</pre><div>un&nbsp;closed <style>no"""
    blocks = page_blocks(html)
    assert [b.text for b in blocks] == ["A", "b", "c&d", "One two three <", "four", "5 < 6", "x y", "un closed"]
    assert blocks[1].path == (("nav", "top", "menu"), ("li",)) and blocks[2].linked == 3
    assert page_blocks(None) == page_blocks("") == page_blocks("<div><!--") == []


@pytest.mark.parametrize("unreadable", [
    "<svg-icon name='x'></svg-icon>", "<template-x>", "<object-view/>", "<svg/>", '<svg class="a>b" />', "<svg>", "<noscript>",
    "<svg><text>no</text></svg>", "<template><p>no</template>", "<SVG\n width='1'><title>no</title></svg >",
])
def test_text_after_unreadable_elements(unreadable):
    blocks = page_blocks(f"<p>one</p>{unreadable}<p>two</p><p>three</p>")
    assert [b.text for b in blocks] == ["one", "two", "three"]


def test_outer_elements_count_at_any_depth():
    inside, outside = (page_blocks(f"{start}{'<div>' * 40}<p>text") for start in ("<aside class='comments'>", ""))
    assert (block_labeller.page_matrix(inside) != block_labeller.page_matrix(outside)).any()


def test_main_text_of_new_layouts(spark):
    rng = random.Random(8)
    sentences = [invented_text(rng, rng.randint(1, 60)).strip() for _ in range(300)]
    made = [layouts.training_page(rng, sentences) for _ in range(120)]
    want = ["\n".join(b.text.replace(layouts.MAIN_MARK, "") for b in page_blocks(h) if layouts.MAIN_MARK in b.text) for h in made]
    rows = [(i, f"u{i}", h.replace(layouts.MAIN_MARK, "")) for i, h in enumerate(made)] + [(500, None, None), (501, "", ""), (None, "x", "<nav>a</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = {r.page_id: r for r in main_text.main_texts(pages).collect()}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got.values())
    assert got[500].text == got[501].text == ""
    # A layout may leave open what its unnamed parts are, so a few pages may differ in a block.
    assert np.mean([got[i].text == w for i, w in enumerate(want)]) > 0.75
    lines = [(set(got[i].text.split("\n")), set(w.split("\n"))) for i, w in enumerate(want)]
    assert sum(len(a ^ b) for a, b in lines) < 0.05 * sum(len(b) for _, b in lines)
    assert main_text.main_texts(pages.where("false")).count() == 0


def test_blocks_of_pages_written_by_hand():
    # Made-up pages with the faults that real ones have.
    texts = lambda html: [b.text for b in page_blocks(html)]
    assert texts("<p title=Bob's>One</p><p>Two isn't lost</p><p>Three</p>") == ["One", "Two isn't lost", "Three"]
    assert texts('<p title="a > b" data-x=\'c > d\'>One</p><p a = "x>y">Two') == ["One", "Two"]
    assert texts("<p>1 < 2 and 3 <4> 5</p><svg/><p>x<svg-icon>i</svg-icon></p><svg>no</svg><p>y") == ["1 < 2 and 3 <4> 5", "xi", "y"]
    assert texts("<SVG a='/'>no</svg ><noscript>no</noscript><object>stays <p>open") == ["stays", "open"]
    assert texts("<p>one<!-- > no --><br>two<script>if (a<b) '</p>'</script></p>three <b") == ["one two", "three <b"]
    assert texts('<p>one</p><p class="never closed>two</p><p>three</p>')[0] == "one"


@pytest.mark.parametrize("piece", ["<a ", "<p '", "<svg>", "<p a='", '<p a="x>', "<!", "<", "<object a='>'>", "</"])
def test_broken_pages_take_linear_time(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    page_blocks(page)
    page_blocks(page + ">")
    assert time.process_time() - start < 10


def test_sample_is_bounded_when_rows_repeat(spark):
    docs = spark.createDataFrame([(i % 20, "x" * 100) for i in range(500)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    whole = labelled_sample(docs, labels, "toxic", 100)
    assert len(whole) == len({i for _, _, i in whole}) > 8
    assert labelled_sample(docs, labels, "toxic", 100, most_bytes=350) == whole[:3]
