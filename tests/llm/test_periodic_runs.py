"""Periodic runs against brute force; all words are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from wayfarer.llm.periodic_runs import CommonPrefixes, SuffixTree, collapse_runs, find_runs, run_report


def _brute_runs(words):
    """Every run by trying each period and each start."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(
                all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period)
            ) if length >= max(24, 3 * period) else True
            if not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _periodic_words(rng, kinds, size):
    """Random words with a few stretches that go round."""
    words = [f"w{rng.randrange(kinds)}" for _ in range(size)]
    for _ in range(rng.randrange(4) if size > 30 else 0):
        start, period = rng.randrange(size - 5), rng.randrange(1, 20)
        for k in range(start + period, min(size, start + rng.randrange(90))):
            words[k] = words[k - period]
    return words


@pytest.mark.parametrize("kinds", [1, 2, 3, 5, 50])
def test_runs_equal_brute_force(kinds):
    rng = random.Random(kinds)
    for _ in range(250):
        words = _periodic_words(rng, kinds, rng.randrange(120))
        assert [tuple(r) for r in find_runs([w.encode() for w in words]).tolist()] == _brute_runs(words)


def test_trees_order_suffixes_and_know_their_common_starts():
    rng = random.Random(8)
    for kinds in (1, 2, 9):
        sequence = [rng.randrange(kinds) + 1 for _ in range(60)]
        tree = SuffixTree(sequence)
        assert tree.tour()[0].tolist() == sorted(range(61), key=lambda k: sequence[k:])
        assert tree.tour(reverse=True)[0].tolist() == sorted(range(61), key=lambda k: [-n for n in sequence[k:]])
        common = CommonPrefixes(*tree.tour())
        a, b = np.array([(a, b) for a in range(60) for b in range(a + 1, 61)]).T
        shared = lambda x, y: next((k for k in range(60 - y) if sequence[x + k] != sequence[y + k]), 60 - y)
        assert common(a, b).tolist() == [shared(x, y) for x, y in zip(a.tolist(), b.tolist())]


def test_long_texts_take_linear_time():
    rng = random.Random(1)
    for period in (1, 13, 9000):
        words = [str(rng.randrange(10**6)).encode() for _ in range(period)]
        assert find_runs((words * (60_000 // period + 1))[:60_000]).tolist() == [[0, 60_000, period]]


def test_report_of_odd_and_repeated_rows(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "one", "x " * 23, "\n".join("x" * 24), "a b\x85c\xa0 " * 12]
    texts += [" ".join(_periodic_words(rng, rng.choice([2, 40]), 200)) for _ in range(40)] + ["x " * 30] * 2
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)] + [(None, "y " * 30, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = _brute_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        expected.append((
            doc_id, len(runs), *most, most[1] and 1000 * most[1] // most[2],
            digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
            digest(" ".join(w for k, w in enumerate(words) if k not in gone)),
        ))
    found = run_report(collapse_runs(docs, ["doc_id"]), ["doc_id"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert run_report(collapse_runs(docs.limit(0), ["doc_id"]), ["doc_id"]).count() == 0
