import math
import random
import time
from itertools import product

import numpy as np

from welldeck.llm import latent_state_model as lsm
from welldeck.llm.host_reputation import judge_addresses
from welldeck.llm.html_text import PageModel, main_texts, parse_page, train_page_model
from welldeck.llm.toxicity import maximal_segments, toxic_passages, train_toxicity
from pyspark.sql import functions as F


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(1)
    model = lsm.LatentStates(draw.dirichlet(np.ones(3)), draw.dirichlet(np.ones(3), 3), draw.dirichlet(np.ones(lsm.CLASSES + 1), 3).T)
    texts = [[5], [1, 2, 3, 1], [7, 7], []]
    lengths = np.array([len(t) for t in texts])
    scores = lsm.Sequences(np.array([c for t in texts for c in t]), lengths).log10_probabilities(model)
    for text, score in zip(texts, scores):
        total = sum(math.prod((model.first[z[0]], *(model.follow[a, b] for a, b in zip(z, z[1:])), *(model.emit[c, s] for c, s in zip(text, z))))
                    for z in product(range(3), repeat=len(text)) if text) if text else 1
        assert math.isclose(score, math.log10(total), abs_tol=1e-9)


def test_language_model_on_odd_documents(odd_docs, no_docs):
    scored = lsm.score_texts(odd_docs, F.col("doc_id") != 5).collect()
    assert len(scored) == odd_docs.count() and all(math.isfinite(r.score) and r.score < 0 for r in scored)
    assert {r.n_tokens for r in scored if r.doc_id in (0, 1, 2)} == {1}
    assert lsm.score_texts(no_docs, F.lit(True)).isEmpty()
    assert lsm.score_texts(odd_docs, F.lit(False)).count() == odd_docs.count()


def test_maximal_segments_equal_the_definition():
    """The best segment is taken first, then the best of what lies left and right of it."""
    def split(scores, start):
        best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return split(scores[:a], start) + [(start + a, start + b, best[0])] + split(scores[b:], start + b)

    draw = random.Random(2)
    for _ in range(300):
        scores = [draw.randint(-9, 9) + draw.random() for _ in range(draw.randint(0, 12))]
        found = maximal_segments([(i, i + 1, s) for i, s in enumerate(scores)])
        assert [(a, b, round(s, 6)) for a, b, s in found] == [(a, b, round(s, 6)) for a, b, s in split(scores, 0)]


def test_toxicity_learns_words_and_survives_odd_tables(spark, odd_docs, no_docs):
    draw = random.Random(4)
    # Made-up insults stand for toxic words.
    texts = [" ".join(draw.choices(("a", "the", "of", "tree"), k=60) + ["blarghead"] * (i % 4 == 0) * 3) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    scored = {r.doc_id: r for r in toxic_passages(docs, model).collect()}
    assert all((scored[i].toxicity >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scored[300].toxic_passages[0].start >= 60
    assert toxic_passages(odd_docs, model).where("toxicity >= 0.5").isEmpty()
    assert toxic_passages(no_docs, train_toxicity(no_docs, labels)).isEmpty()


def test_rules_and_reputation(spark):
    pages = spark.createDataFrame(list(enumerate([
        "http://bad.com/1", "http://new.com/a?x#y", "HTTP://Sub.Example.NET/en/x", "no address", None, "http://x.net", "http://x.net/?q"])),
        "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.com/x", 0)] * 200 + [(f"http://ok{i}.com/", 1) for i in range(300)] + [("http://a.org", None)],
                                     "url string, good int")
    judged = {r.page_id: r for r in judge_addresses(pages, outcomes).collect()}
    assert [judged[i].verdict for i in range(7)] == ["block", "allow", "allow", "allow", "allow", "allow", "block"]
    assert (judged[2].host, judged[2].path, judged[2].rule) == ("sub.example.net", "/en/x", "example.net/en/")
    assert (judged[5].path, judged[5].rule, judged[6].rule, judged[4].host) == ("", None, "net/", "")
    assert judge_addresses(pages.limit(0), outcomes.limit(0)).isEmpty()


PAGE = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><article><h1>Head &amp; line</h1><p>Some  text that
goes on <b>and</b> on for long enough to be read.<p>More text of the same kind, with a number of words in it.<div class="comments"><p>I liked
it very much indeed, thank you.</div></article><div class="ad">Buy this</div><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, "u", PAGE) for i in range(30)] + [(30, "u", None), (31, None, ""), (32, "u", "<p>a < b"), (33, "u", "<" * 5000)],
                                  "page_id long, url string, html string")
    model = train_page_model(pages)
    found = {r.page_id: r.text for r in main_texts(pages, model).collect()}
    assert found[0] == ("Head & line\nSome text that goes on and on for long enough to be read.\n"
                        "More text of the same kind, with a number of words in it.")
    assert found[30] == found[31] == ""
    assert main_texts(pages.limit(0), train_page_model(pages.limit(0))).isEmpty()


def test_marginals_equal_a_sum_over_all_labelings():
    draw = np.random.default_rng(6)
    nodes, _ = parse_page("<div><p>a</p><ul><li>b</li></ul></div><p>c</p>")
    model = PageModel({f: tuple(draw.uniform(0.1, 1, 3)) for n in nodes for f in n.features()}, tuple(map(tuple, draw.dirichlet(np.ones(3), 3))))
    total = np.zeros(len(nodes))
    for labels in product(range(3), repeat=len(nodes) - 1):
        labels = (0, *labels)
        p = math.prod(model.follow[labels[n.parent]][labels[i]] * math.prod(model.likelihood[f][labels[i]] for f in n.features())
                      for i, n in enumerate(nodes) if i)
        total += p * np.array([1, *(x == 1 for x in labels[1:])])
    assert np.allclose(model.content_probabilities(nodes)[1:], total[1:] / total[0])


def test_every_training_round_covers_all_text(spark):
    """So the scores don't depend on how many blocks the text is cut into."""
    draw = random.Random(8)
    words = [[f"{kind}{i}" for i in range(20)] for kind in "abc"]  # made-up words of three sources
    docs = spark.createDataFrame([(i, " ".join(draw.choices(words[i % 3], k=50))) for i in range(120)], "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in lsm.score_texts(docs.repartition(n, "doc_id"), F.lit(True)).collect()} for n in (1, 12))
    assert all(math.isclose(one[i], many[i], rel_tol=1e-6) for i in range(120))


def test_counts_and_base_score_equal_a_direct_count(spark):
    texts = {0: "The cat the dog", 1: None, 2: "a cat\ta", 3: "unseen the", 4: "the"}  # the last two are held out
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    seen = ["the", "cat", "the", "dog", None, None, "a", "cat", "a", None]
    found = {r.doc_id: r for r in lsm.score_texts(docs, F.col("doc_id") < 3).collect()}
    for i, text in texts.items():
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((seen.count(t) + 1) / (len(seen) + len(set(seen)) + 1)) for t in tokens)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(t in seen for t in tokens), len(seen))
        assert math.isclose(found[i].base_score, base, abs_tol=1e-9) and found[i].score < 0


def test_states_learn_words_from_their_neighbours(spark):
    """Texts keep to one of two made-up vocabularies; a text that mixes them is less likely."""
    draw = random.Random(3)
    words = [[f"{kind}{i}" for i in range(40)] for kind in "ab"]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(words[i % 2], k=60))) for i in range(200)]
                                 + [(-1, " ".join(draw.choices(words[0], k=60))), (-2, " ".join(draw.choices(words[0] + words[1], k=60)))], "doc_id long, text string")
    found = {r.doc_id: r.score - r.base_score for r in lsm.score_texts(docs, F.col("doc_id") >= 0).collect()}
    assert found[-1] > 12 and found[-1] > found[-2] + 5


def test_odd_pages_take_linear_time():
    """A megabyte of tags left open, or of quotes that never end, parses in seconds."""
    for page in ("<a " * 300_000, "<p><table>" + "<div>" * 100_000, '<a "<a>"' * 100_000 + "'", "<div>" * 50_000 + "</x>" * 100_000):
        started = time.monotonic()
        parse_page(page)
        assert time.monotonic() - started < 30


def test_tags_with_quotes_and_without_an_end():
    nodes, texts = parse_page("""<p title="a > b">one<b x='>'>two</b> < <i three <div class="ad">four</div><a "five""")
    assert [n.tag for n in nodes] == ["page", "p"]
    assert "".join(t for _, _, t in texts) == 'onetwo < four<a "five'
