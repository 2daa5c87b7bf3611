import random

import numpy as np

from welldeck.llm import repeated_passages
from welldeck.llm.repeated_passages import document_repeats, remove_repeats
from welldeck.llm.simhash import near_copy_groups, near_links
from welldeck.operators.graph import linked_components


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_links_join_what_differs_in_two_bits(spark):
    draw = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for size in (1, 2, 5, 300):  # the last fills large cells
        seed = draw.getrandbits(64)
        prints |= {seed} | {seed ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(size)}
    signed = [int(x) for x in np.array(sorted(prints), np.uint64).view(np.int64)]
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    found = {r.node: r.component for r in linked_components(near_links(table)).collect()}
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert {n: found.get(n, n) for n in signed} == components(signed, pairs)


def test_groups_of_odd_documents(odd_docs, no_docs):
    groups = {r.doc_id: r.component_id for r in near_copy_groups(odd_docs).collect() if r.doc_id != 3}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[4] == groups[5] == groups[6] == 4
    assert near_copy_groups(odd_docs).count() == odd_docs.count() and near_copy_groups(no_docs).isEmpty()


def marked_bytes(texts, length, keep_first):
    seen, out = {}, [bytearray(len(t)) for t in texts]
    for i, t in enumerate(texts):
        for j in range(len(t) - length + 1):
            seen.setdefault(t[j:j + length], []).append((i, j))
    for places in seen.values():
        for i, j in places[1:] if keep_first else places if len(places) > 1 else ():
            out[i][j:j + length] = b"\1" * length
    return [bytes(b for b, gone in zip(t, o) if not gone) for t, o in zip(texts, out)]


def test_repeats_equal_a_search_string_by_string(spark):
    draw = random.Random(7)
    passages = [" ".join(draw.choices(("the", "of", "zebra", "ümlaut", "x"), k=90)) for _ in range(6)]
    texts = [" ".join(draw.choices(passages, k=draw.randint(0, 3)) + [str(draw.random())]) for _ in range(50)] + ["", "ab" * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for keep_first in (True, False):
        cut = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, length=120, keep_first=keep_first).collect()}
        assert [cut[i] for i in range(len(texts))] == marked_bytes([t.encode() for t in texts], 120, keep_first)


def test_common_passages_between_texts_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON", 3)
    split, cut_edges = [], repeated_passages._split_edges

    def watched(around, length):
        out = cut_edges(around, length)
        split.append(out.where("octet_length(context) = 16").count())
        return out

    monkeypatch.setattr(repeated_passages, "_split_edges", watched)
    draw = random.Random(11)
    shared = "".join(draw.choices("abcdefgh ", k=400))
    texts = [f"{draw.choice('xyz')}{draw.random()}{draw.choice('xyz')}{shared}{draw.choice('xyz')}{draw.random()}" for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for keep_first in (True, False):
        cut = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, length=120, keep_first=keep_first).collect()}
        assert [cut[i] for i in range(len(texts))] == marked_bytes([t.encode() for t in texts], 120, keep_first)
    assert min(split) > 0


def test_repeats_in_odd_documents(odd_docs, no_docs):
    cut = remove_repeats(odd_docs, keep_first=False)
    sizes = {r.doc_id: len(r.kept) for r in cut.collect()}
    assert sizes[0] == 0 and sizes[4] == 22 and sizes[8] == 0 and sizes[11] == 0
    assert remove_repeats(no_docs).isEmpty()


def test_repeats_stay_found_when_files_are_split_anew(spark, tmp_path):
    shared = " ".join(f"s{i}" for i in range(200))
    docs = [(i, f"{i} begins {'x' * i} {shared}" if i % 2 else " ".join(f"w{i}x{j}" for j in range(200))) for i in range(40)]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(8).write.parquet(f"{tmp_path}/documents.parquet")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        cut = document_repeats(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.minPartitionNum", "8")
        removed = {r.doc_id: r.n_removed for r in cut.collect()}
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert all(removed[i] >= len(shared) if i % 2 else removed[i] == 0 for i in range(40))
