"""Stretches of text in which the same words come round again and again.

A run is a stretch of words with a smallest period that covers it several times and that no
neighbouring word continues. Every run holds a Lyndon root: a period's length of words that is smaller
than all its rotations, under the order of the words or its reverse. So the longest Lyndon word at each
position is the only candidate there, and it is extended to both sides as far as the period holds. How
far that is comes from suffix trees of the words and of their reversal, as the depth at which two
suffixes part.

Trees are built only where runs can be: every 8 neighbouring words of a run occur again within it, at
a distance of at most a third of its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import mix

#: Shortest run, and how many times its period it covers at least.
LEAST_WORDS, LEAST_TURNS = 24, 3
#: A power of two. Any run is at least this long beyond two periods, less one, so that each stretch of so many words
#: within it has an equal one a period before or after.
GRAM = 8


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers from 1 on, which 0 ends."""

    def __init__(self, sequence: list[int]):
        text = [*sequence, 0]
        self.width = max(text) + 1
        self.child, self.depth, self.leaf = self._build(text, self.width)
        self.keys = np.fromiter(self.child, np.int64, len(self.child))
        self.nodes = np.fromiter(self.child.values(), np.int64, len(self.child))

    @staticmethod
    def _build(text: list[int], width: int) -> tuple[dict[int, int], list[int], list[int]]:
        """Children by ``node * width + first number``; per node its depth and, for a leaf, its suffix."""
        child: dict[int, int] = {}
        begin, depth, leaf, link = [0], [0], [-1], [0]
        node = edge = matched = oldest = 0
        for end, number in enumerate(text):
            above = 0
            while oldest <= end:
                if not matched:
                    edge = end
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    holder = node
                else:
                    if leaf[below] < 0 and matched >= depth[below] - depth[node]:
                        step = depth[below] - depth[node]
                        node, edge, matched = below, edge + step, matched - step
                        continue
                    if text[begin[below] + matched] == number:
                        if above:
                            link[above] = node
                        matched += 1
                        break
                    holder = child[key] = len(begin)
                    begin.append(begin[below])
                    depth.append(end - oldest)
                    leaf.append(-1)
                    link.append(0)
                    begin[below] += matched
                    child[holder * width + text[begin[below]]] = below
                child[holder * width + number] = len(begin)
                begin.append(end)
                depth.append(len(text) - oldest)
                leaf.append(oldest)
                link.append(0)
                if above:
                    link[above] = holder
                above = holder
                oldest += 1
                if node:
                    node = link[node]
                elif matched:
                    matched -= 1
                    edge = oldest
        return child, depth, leaf

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and for each but the first the depth at which it parts from the one before.

        That depth belongs to the topmost node that the Euler tour passes between two leaves. ``reverse``
        turns the order of the numbers round, but an end still comes first.
        """
        parent, number = np.divmod(self.keys, self.width)
        rank = np.where(number > 0, self.width - number, 0) if reverse else number
        order = np.lexsort((-rank, parent))
        children, first = self.nodes[order].tolist(), np.searchsorted(parent[order], np.arange(len(self.depth) + 1)).tolist()
        stack, visited = [0], []
        while stack:
            node = stack.pop()
            visited.append(node)
            stack += children[first[node] : first[node + 1]]
        depth, leaf, visited = np.array(self.depth), np.array(self.leaf), np.array(visited)
        above, eldest = np.zeros(len(depth), int), np.zeros(len(depth), bool)
        above[self.nodes] = parent
        last = np.array(first)[1:] - 1
        inner = np.flatnonzero(leaf < 0)
        eldest[np.array(children)[last[inner]]] = True
        eldest[0] = True
        suffixes = leaf[visited]
        return suffixes[suffixes >= 0], depth[above[visited[~eldest[visited]]]]


class CommonPrefixes:
    """Length of the common start of any two suffixes, in constant time after the tree's tour."""

    def __init__(self, suffixes: np.ndarray, parted: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        rows = [parted.astype(np.int32)]
        while len(rows[-1]) > 1 << len(rows) - 1:
            half = 1 << len(rows) - 1
            rows.append(np.minimum(rows[-1][:-half], rows[-1][half:]))
        self.lowest = np.concatenate(rows)
        self.offset = np.concatenate(([0], np.cumsum([len(r) for r in rows])))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        at = self.offset[level]
        return np.minimum(self.lowest[at + low], self.lowest[at + high - (1 << level)])


def _lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each position: up to the next smaller suffix."""
    ranks, found, waiting = rank.tolist(), [0] * len(rank), []
    for place, own in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > own:
            start = waiting.pop()
            found[start] = place - start
        waiting.append(place)
    return np.array(found[:-1])


def runs_of(sequence: np.ndarray) -> np.ndarray:
    """``start, length, period`` of each run of a sequence of numbers from 1 on."""
    size, numbers = len(sequence), sequence.tolist()
    tree, back = SuffixTree(numbers), SuffixTree(numbers[::-1])
    suffixes, parted = tree.tour()
    ahead, behind = CommonPrefixes(suffixes, parted), CommonPrefixes(*back.tour())
    other = np.empty(size + 1, np.int64)
    other[tree.tour(reverse=True)[0]] = np.arange(size + 1)
    found = []
    for rank in (ahead.rank, other):
        period = _lyndon_lengths(rank)
        start = np.flatnonzero(LEAST_TURNS * period <= size)
        period = period[start]
        right = ahead(start, start + period)
        # Position k of the words is size - 1 - k of the reversal, and size is its empty end.
        left = behind(size - start, size - start - period)
        found.append(np.stack((start - left, left + period + right, period), axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_TURNS * runs[:, 2])]


def _periodic_stretches(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of words that may hold runs; each run lies in one of them as a whole."""
    grams = hashes.view(np.uint64)
    for k in range(GRAM.bit_length() - 1):
        grams = mix(grams[: -(1 << k)] * np.uint64(3) + grams[1 << k :])
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    if not again.any():
        return []
    apart = np.where(again, order[1:] - order[:-1], len(hashes))
    near = np.full(len(grams), len(hashes))
    near[order[1:]] = apart
    near[order[:-1]] = np.minimum(near[order[:-1]], apart)
    found, left = [], [(0, len(hashes))]
    while left:
        start, end = left.pop()
        close = near[start : end - GRAM + 1] <= (end - start) // LEAST_TURNS
        edges = np.flatnonzero(np.diff(np.concatenate(([False], close, [False])))).tolist()
        parts = [(start + a, start + b + GRAM - 1) for a, b in zip(edges[::2], edges[1::2])]
        if parts == [(start, end)]:
            found += parts
        else:
            left += [(a, b) for a, b in parts if b - a >= LEAST_WORDS]
    return found


def find_runs(words: list[bytes]) -> np.ndarray:
    """``start, length, period`` of each run of a text's words, by start and period."""
    found = [np.zeros((0, 3), np.int64)]
    if len(words) >= LEAST_WORDS:
        for start, end in _periodic_stretches(np.array(list(map(hash, words)), np.int64)):
            numbers: dict[bytes, int] = {}
            sequence = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words[start:end]])
            found.append(runs_of(sequence) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, id_cols: list[str], text_col: str = "text") -> DataFrame:
    """``id_cols``, ``n_words``, ``runs`` and ``collapsed`` for every row.

    Words are what stands between ASCII white space, numbered from 0. ``runs`` lists start, length and
    period of each run of at least 24 words and three periods, by start and period. ``collapsed`` is
    the text without the words that some run holds after its first period, joined by single spaces.
    Null, empty and blank texts have no words. Repeated rows are returned as often as they came;
    columns not named are not read.
    """
    kind = "array<struct<start:bigint,length:bigint,period:bigint>>"
    made = [F.lit(0).cast("long").alias("n_words"), F.array().cast(kind).alias("runs"), F.lit("").alias("collapsed")]
    schema = docs.select(*id_cols, *made).schema

    def collapse(text: str | None) -> tuple[int, np.ndarray, str]:
        # Bytes are split at ASCII white space only.
        words = (text or "").encode().split()
        runs = find_runs(words)
        if not len(runs):
            return len(words), runs, b" ".join(words).decode()
        change = np.zeros(len(words) + 1, int)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        return len(words), runs, b" ".join([words[k] for k in kept.tolist()]).decode()

    def search(batches):
        for batch in batches:
            found = [collapse(t.as_py()) for t in batch.column(0)]
            runs = np.concatenate([np.zeros((0, 3), np.int64), *[r for _, r, _ in found]])
            ends = np.concatenate(([0], np.cumsum([len(r) for _, r, _ in found]))).astype(np.int32)
            fields = [pa.array(runs[:, k].copy()) for k in range(3)]
            columns = [
                pa.array([n for n, _, _ in found], pa.int64()),
                pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                pa.array([t for _, _, t in found], pa.string()),
            ]
            yield pa.record_batch([*batch.columns[1:], *columns], [*id_cols, "n_words", "runs", "collapsed"])

    return docs.select(F.col(text_col).alias("_text"), *id_cols).mapInArrow(search, schema)


def run_report(collapsed: DataFrame, id_cols: list[str]) -> DataFrame:
    """Per row of :func:`collapse_runs`: number of runs, the one that turns most often, and checksums.

    Runs are compared by length over period without rounding; of equal ones the first counts. A text
    without runs has nulls there. ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    runs = F.col("runs")
    turns_more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    most = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(turns_more(run, best), run).otherwise(best))
    line = lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n"))
    found = collapsed.withColumn("most", most)
    return found.select(
        *id_cols,
        F.size(runs).cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(F.expr("1000 * most.length div most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(runs, line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
