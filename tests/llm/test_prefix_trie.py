"""The nodes of a conversation trie against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from atlasfold.llm.prefix_trie import conversation_paths, prefix_nodes

TURNS = "conv_id long, turn long, role string, text string, turns string"


def brute_nodes(conversations: dict[int, list[tuple[str, str]]]):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, savings = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            savings[node[:d]] += (len(own) - 1) * words
    digest = {node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() for node in members}
    return sorted(
        (min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), children[node], leaves[node], savings[node], digest[node])
        for node, own in members.items()
    )


@pytest.mark.parametrize("shard_turns", [1, 7, 1 << 20])
def test_prefix_nodes(spark, shard_turns):
    rng = random.Random(3)
    kinds = [("user", "one two"), ("user", ""), ("tool", "one\ttwo three"), ("", "x"), ("user", "a\x1fb c")]
    conversations = {c: rng.choices(kinds, weights=[9, 3, 1, 1, 1], k=rng.randint(1, 6)) for c in range(-20, 200)}
    # Many equal conversations, one that goes on from them, and a long one.
    conversations |= {c: [kinds[0]] * 3 for c in range(1000, 1060)} | {2000: [kinds[0]] * 4, 2001: kinds * 60}
    rows = [(c, t or None, r or None, x or None, "clash") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    paths = conversation_paths(spark.createDataFrame([*rows, (None, 1, "user", "lost", None)], TURNS)).repartition(4)
    without = spark.createDataFrame([(3000, [], []), (3001, [], [])], paths.schema)
    got = prefix_nodes(paths.union(without), shard_turns).fillna(-1).collect()
    assert sorted(map(tuple, got)) == brute_nodes(conversations | {3000: [], 3001: []})


def test_no_conversations(spark):
    assert prefix_nodes(conversation_paths(spark.createDataFrame([], TURNS))).count() == 0
