"""The trie of conversations against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from roadcast.llm import prefix_trie

SCHEMA = "conv_id long, position int, role string, text string, path string, part int"


def _conversations():
    """Made-up chats: many share their first turns, some are equal, some have no turns."""
    r = random.Random(4)
    chats = {i: [(r.choice(["user", ""]), r.choice("ab") * r.randint(1, 2)) for _ in range(r.randint(0, 6))] for i in range(300)}
    return chats | {i: [("user", "same"), ("assistant", "answer")] for i in range(300, 420)}


def _expected(chats):
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for i, turns in chats.items():
        ends[tuple(turns)].append(i)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
            if depth:
                below[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = sum(saved[p] for p in below[path]) + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)
    return sorted((min(ids), len(path), min(members[path[:-1]]) if path else -1, len(ids), len(below[path]), leaves[path],
                   saved[path], hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
                  for path, ids in members.items())


@pytest.mark.parametrize("paths, merged", [(100_000, 64), (20, 64), (7, 2)])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, paths, merged):
    monkeypatch.setattr(prefix_trie, "PARTITION_PATHS", paths)
    monkeypatch.setattr(prefix_trie, "MERGED_PARTITIONS", merged)
    monkeypatch.setattr(prefix_trie, "IDS_PER_ROW", 7)
    chats = _conversations()
    rows = [(i, None, None, None, "x", 1) for i in chats] + [(None, 1, "user", "no id", "x", 1)]
    rows += [(i, n, role or None, text, "x", 1) for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found) == _expected(chats)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
