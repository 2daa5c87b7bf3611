import hashlib
import random
from collections import defaultdict

import pytest

from welldeck.llm import conversation_tree
from welldeck.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _by_prefix(conversations):
    """The nodes, by listing the members of every sequence of first turns."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block_bytes", [1, 300, 1 << 20])
def test_nodes_match_a_listing_of_all_beginnings(spark, monkeypatch, block_bytes):
    """Made-up chats that often begin alike or are copies, one of them very long."""
    monkeypatch.setattr(conversation_tree, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    chats = {i: tuple((rng.choice(["user", "bot"]), rng.choice(["hi", "ünd", ""])) for _ in range(rng.randint(0, 5))) for i in range(90)}
    chats |= {i: (("user", "hi"), ("bot", "ho")) for i in range(200, 260)} | {300: (("user", "hi"),) * 500}
    turns = spark.createDataFrame([(c, n, *t, "x") for c, x in chats.items() for n, t in enumerate(x)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = [tuple(r) for r in prefix_tree(turns, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == _by_prefix(chats)


def test_nulls_repeats_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 2, None, "b", None), (1, None, "user", None, None), (1, 2, None, "b", None), (None, 1, "user", "x", None),
                                   (7, 0, "user", "", None)], SCHEMA)
    found = {tuple(r) for r in prefix_tree(turns).collect()}
    assert found == _by_prefix({1: (("user", ""), ("", "b"), ("", "b")), 7: (("user", ""),)})
    assert prefix_tree(turns.limit(0)).count() == 0
