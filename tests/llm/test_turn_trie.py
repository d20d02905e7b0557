import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from boxoffice.llm import turn_trie
from boxoffice.llm.turn_trie import ended_conversations, id_digests, prefix_trie, sort_paths

from .corpus import sentence


def conversations(spark, rows):
    """Conversations whose extra columns share names with columns the operator uses itself."""
    return spark.createDataFrame([(i, turns, 1, "x", b"k") for i, turns in rows],
                                 "conv_id bigint, turns array<struct<role string, text string>>, count int, path string, ends binary")


def slow_trie(rows):
    """Every beginning with its figures, from a dictionary of all beginnings."""
    rows = [(i, tuple((r or "", t or "") for r, t in turns or ())) for i, turns in rows if i is not None]
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in rows:
        ends[turns].append(i)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((min(held), len(node), min(members[node[:-1]]) if node else -1, len(held), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() if ends[node] else "")
                  for node, held in members.items())


def found(convs):
    digests = id_digests(ended_conversations(convs))
    rows = prefix_trie(convs).join(digests, "ends", "left").drop("ends").collect()
    return sorted((x.conv_id, x.depth, -1 if x.parent_conv_id is None else x.parent_conv_id, x.n_convs, x.n_children,
                   x.n_leaves, x.saved_tokens, x.digest or "") for x in rows)


def made_up(r, n):
    """Made-up chats that often begin alike, some of them equal, some very long."""
    texts = [("user", sentence(r, k)) for k in (1, 2, 5)] + [("assistant", "a b"), ("a", "ssistanta b"), (None, None), ("", "")]
    long = [r.choice(texts) for _ in range(60)]
    rows = [(i * 7 % 1009 - 20, [r.choice(texts[:r.randrange(2, 8)]) for _ in range(r.randrange(6))]) for i in range(n)]
    rows += [(2000 + i, long[:r.randrange(61)] + [r.choice(texts)] * r.randrange(3)) for i in range(40)]
    return rows + [(3000, None), (3001, []), (None, [texts[0]]), (5, long), (5, long)] + [(4000 + i, long[:20]) for i in range(50)]


@pytest.mark.parametrize("range_turns", [1 << 18, 40])
def test_trie_matches_counting_every_beginning(spark, monkeypatch, range_turns):
    monkeypatch.setattr(turn_trie, "_RANGE_TURNS", range_turns)
    rows = made_up(random.Random(range_turns), 400)
    assert found(conversations(spark, rows)) == slow_trie(rows)


def test_small_tables(spark):
    assert prefix_trie(conversations(spark, [])).collect() == []
    for rows in ([(7, None)], [(7, [("user", "one two")])], [(7, [("user", "one two")]), (3, [("user", "one two")])]):
        assert found(conversations(spark, rows)) == slow_trie(rows)


def test_paths_are_sorted_like_lists():
    r = random.Random(8)
    paths = sorted({tuple(r.choice([1, 2, -3]) for _ in range(r.randrange(40))) for _ in range(300)}
                   | {(1,) * k for k in range(60)}, key=lambda p: r.random())
    size = np.array([len(p) for p in paths])
    turns = np.array([[t, t, 0] for p in paths for t in p])
    order, shared = sort_paths(turns, np.cumsum(size) - size, size)
    assert [paths[i] for i in order] == sorted(paths)
    for a, b, n in zip(order, order[1:], shared[1:]):
        assert paths[a][:n] == paths[b][:n] and paths[a][n:n + 1] != paths[b][n:n + 1]
