import random
import re

import pytest

from welldeck.llm.decontamination import build_index, find_passages, judge_documents

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def hit_words(text, items, window):
    words, hit, found = WORDS.findall((text or "").lower()), set(), set()
    for name, item in items:
        item = WORDS.findall((item or "").lower())
        width = min(window, len(item))
        for i in range(len(item) - width + 1 if item else 0):
            for j in range(len(words) - width + 1):
                if words[j:j + width] == item[i:i + width]:
                    hit.update(range(j, j + width))
                    found.add(name)
    return len(words), len(hit), len(found)


def test_hits_equal_a_search_word_by_word(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("ab", k=draw.randint(0, 60))) for _ in range(60)] + [None, "a", "b, A!"]
    items = [(i, " ".join(draw.choices("ab", k=draw.randint(0, 9)))) for i in range(12)] + [(12, None), (3, "a b b a a a"), (13, "b a")]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[1])], "doc_id long, text string")
    judged = judge_documents(docs, spark.createDataFrame(items, "item_id long, text string"), window=6)
    found = sorted((r.doc_id, r.n_words, r.n_hit, r.n_items) for r in judged.collect())
    assert found == sorted((r.doc_id, *hit_words(r.text, items, 6)) for r in docs.collect())


def test_odd_documents_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "cat sat on"), (None, "mat")], "item_id long, text string")
    judged = judge_documents(odd_docs, items).collect()
    assert len(judged) == odd_docs.count()
    assert {(r.n_hit, r.n_items, r.contaminated) for r in judged if r.doc_id in (4, 5, 6)} == {(4, 1, True)}
    assert judge_documents(no_docs, items).isEmpty()
    assert not judge_documents(odd_docs, items.limit(0)).where("contaminated").count()


@pytest.mark.parametrize("slack, found", [(0, False), (1, True)])
def test_slack_finds_passages_with_a_word_added(spark, slack, found):
    docs = spark.createDataFrame([(1, "go one two three very four five six")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "one two three four five six")], "item_id long, text string")
    assert (find_passages(build_index(docs), items, slack=slack).count() > 0) == found
