"""The prefix tree of conversations against brute force; all turns are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from wayfarer.llm import conversation_trie
from wayfarer.llm.conversation_trie import DoubleArrayTrie, gather_turns, prefix_nodes


def _brute_nodes(conversations):
    """Every prefix with its members, and sums over all prefixes that start with it."""
    nodes = {}
    for conv_id, turns in conversations:
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv_id)
    parents = {p[:-1] for p in nodes if p}
    found = []
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[: len(prefix)] == prefix]
        ends = sorted(c for c, turns in conversations if tuple(turns) == prefix)
        found.append((
            min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members),
            sum(p[:-1] == prefix for p in below if p != ()), sum(p not in parents for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def _conversations(rng, count):
    turns = [(r, t) for r in ("user", "assistant", "") for t in ("", "a", "été", "long " * 5)]
    return [(k * 7 % 1000, rng.choices(turns[: rng.choice([1, 3, 12])], k=rng.choice([0, 1, 2, 2, 5, 9]))) for k in range(count)]


@pytest.mark.parametrize("shard_rows", [1, 5, 1000])
def test_nodes_equal_brute_force_however_shards_fall(spark, monkeypatch, shard_rows):
    rows = _conversations(random.Random(3), 150) + [(1000 + k, [("user", "a")] * 3) for k in range(60)]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>")
    pack = conversation_trie._pack_shards

    def small_shards(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, shard_rows):
                yield from pack([batch.slice(k, shard_rows)])

    monkeypatch.setattr(conversation_trie, "_pack_shards", small_shards)
    found = sorted(map(tuple, prefix_nodes(table).collect()), key=str)
    assert found == _brute_nodes(rows)


def test_turns_are_gathered_in_order_and_odd_rows_count(spark):
    rows = [(1, 2, "user", "b", 0), (1, None, None, None, 0), (1, 2, "user", "a", 0), (1, 2, "user", "a", 0), (None, 1, "user", "x", 0), (2, 1, "", "", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    turns = gather_turns(table)
    expected = [(1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]), (2, [("", "")])]
    assert sorted((r.conv_id, [tuple(t) for t in r.turns]) for r in turns.collect()) == expected
    assert sorted(map(tuple, prefix_nodes(turns).collect()), key=str) == _brute_nodes(expected)
    assert prefix_nodes(turns.limit(0)).count() == 0


def test_long_conversations_and_wide_nodes():
    rng = np.random.default_rng(1)
    lengths = np.array([20_000, *[2] * 5000])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    numbers = rng.integers(0, 3000, lengths.sum())
    trie = DoubleArrayTrie(numbers, starts, lengths)
    levels = [dict(zip(rows.tolist(), slots.tolist())) for rows, slots in trie.walk(numbers, starts, lengths)]
    assert len(levels) == 20_001 and len(trie.check) < 20 * lengths.sum()
    second = {}
    for row, slot in levels[2].items():
        second.setdefault(tuple(numbers[starts[row] : starts[row] + 2]), set()).add(slot)
    assert all(len(s) == 1 for s in second.values()) and len(set().union(*second.values())) == len(second)
    with pytest.raises(KeyError):
        list(trie.walk(np.array([2999, 2999, 2999, 2999]), np.array([0]), np.array([4])))
