import random

from welldeck.llm.periodic_runs import collapse_runs, find_runs, run_digests


def _by_comparison(words):
    """Runs of two periods or more, by comparing the words at every distance."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period:
                runs.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_match_a_comparison_at_every_distance():
    rng = random.Random(7)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.choice([b"a", b"b", b"c"][:rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
            turn = rng.randint(1, 9)
            texts.append([words[i % turn] if turn < len(words) and turn % 2 else w for i, w in enumerate(words)])
        assert [sorted(map(tuple, runs.tolist())) for runs in find_runs(texts, 2, 2)] == [_by_comparison(x) for x in texts]


def test_long_runs_take_linear_time():
    assert find_runs([[b"so"] * 300_000, [b"so", b"on"] * 100_000])[1].tolist() == [[0, 200_000, 2]]


def test_repeats_are_cut_to_one_turn(spark):
    texts = {1: "go  and on and on and on and on and stop", 2: "no no no no no", 3: None, 4: " \t", 5: "no\nno no no no no", 6: "x y x y x y"}
    docs = spark.createDataFrame([(i, t, "k") for i, t in texts.items()], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert {i: r["collapsed"] for i, r in found.items()} == {
        1: "go and on stop", 2: "no no no no no", 3: "", 4: "", 5: "no", 6: "x y x y x y"}
    assert [tuple(x) for x in found[1]["runs"]] == [(1, 9, 2)]
    best = {r["doc_id"]: tuple(r)[1:6] for r in run_digests(collapse_runs(docs)).collect()}
    assert best[1] == (1, 1, 9, 2, 4500) and best[3] == (0, None, None, None, None)


def test_odd_documents(odd_docs, no_docs):
    assert collapse_runs(odd_docs).count() == odd_docs.count()
    assert run_digests(collapse_runs(no_docs)).count() == 0
