from collections import defaultdict

from pyspark.sql import functions as F

from welldeck.llm.exact_dedup import drop_copies, mark_copies


def expected(rows, pick):
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    return sorted((repr(r.doc_id), pick([i for i in groups[r.text or ""] if i is not None], default=None),
                   len(groups[r.text or ""])) for r in rows)


def test_every_row_names_the_copy_that_stays(odd_docs):
    for keep, pick in (("smallest", min), ("largest", max)):
        marked = mark_copies(odd_docs, keep=keep).collect()
        assert sorted((repr(r.doc_id), r.keep_id, r.group_size) for r in marked) == expected(odd_docs.collect(), pick)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in marked)


def test_texts_that_share_a_hash_stay_apart(odd_docs):
    weak = lambda text: F.length(text) % 2
    marked = mark_copies(odd_docs, keep="largest", content_hash=weak).collect()
    assert sorted((repr(r.doc_id), r.keep_id, r.group_size) for r in marked) == expected(odd_docs.collect(), max)
    assert drop_copies(odd_docs, content_hash=weak).count() == len({r.text or "" for r in odd_docs.collect()})


def test_one_whole_row_of_each_text_stays(odd_docs, no_docs):
    kept = drop_copies(odd_docs, keep="largest")
    assert kept.columns == odd_docs.columns
    assert {r.text or "": r.doc_id for r in kept.collect()}["the cat sat on the mat"] == 5
    assert kept.subtract(odd_docs).isEmpty()
    assert drop_copies(no_docs).isEmpty() and mark_copies(no_docs).isEmpty()
