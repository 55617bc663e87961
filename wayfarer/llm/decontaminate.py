"""Benchmark passages in documents, found by SimHash and confirmed by weighted shingles.

Every benchmark item gets 64-bit SimHashes of its opening words, as many words as its length class
has. Windows of that size move over each document by a fixed step, and an item is hashed from each of its
first words within that step, so that a copy always lines up with a window. Fingerprints are cut into four
blocks: two that differ in at most ``RADIUS`` bits differ in at most two bits of some block. Each block has
a sorted index that holds every fingerprint under its own value and those one bit away; a window looks up
its own value and those one bit away, so they meet. Only fingerprints met this way are compared, and then
the window with the whole item, by the weight of the shingles they share.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import list_rows, lower_ascii, mix, shingles, word_hashes

#: Largest distance of fingerprints that is found without fail; a block then has 2 wrong bits at most.
RADIUS, BLOCKS, BLOCK_BITS = 11, 4, 16
#: A block as it is, and with each of its bits flipped.
FLIPS = np.concatenate(([0], 1 << np.arange(BLOCK_BITS)))
#: About how many words of benchmark items a task holds at a time.
PART_WORDS = 2_000_000


class _BlockIndex:
    """Fingerprints by the values of one block, at most one bit off."""

    def __init__(self, values: np.ndarray):
        near = (values[:, None] ^ FLIPS).ravel()
        self.members = (np.argsort(near, kind="stable") // len(FLIPS)).astype(np.int32)
        self.count = np.bincount(near, minlength=1 << BLOCK_BITS)
        self.start = np.cumsum(self.count) - self.count
        every = np.arange(1 << BLOCK_BITS)
        self.reached = np.logical_or.reduce([self.count[every ^ flip] > 0 for flip in FLIPS])

    def pairs(self, values: np.ndarray, most: int = 2_000_000):
        """Runs of (place in ``values``, fingerprint) that are at most two bits apart, about ``most`` at a time."""
        places = np.flatnonzero(self.reached[values])
        looked_up = (values[places][:, None] ^ FLIPS).ravel()
        count = self.count[looked_up]
        hits = np.flatnonzero(count)
        count, start = count[hits], self.start[looked_up[hits]]
        ends = np.cumsum(count)
        first = 0
        while first < len(hits):
            before = ends[first] - count[first]
            last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
            n = count[first:last]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(places[hits[first:last] // len(FLIPS)], n), self.members[np.repeat(start[first:last], n) + within]
            first = last


def _running_bits(hashes: np.ndarray) -> np.ndarray:
    """Column k: for each of 64 bits, how many of the first k words have it set."""
    planes = np.ascontiguousarray(mix(hashes.view(np.uint64)).view(np.uint8).reshape(-1, 8).T)
    bits = np.zeros((64, len(hashes) + 1), np.int16)
    bits[:, 1:] = np.unpackbits(planes, axis=0, bitorder="little")
    # Sums may wrap; the difference of two columns less than 2**15 words apart is right all the same.
    return np.cumsum(bits, axis=1, dtype=np.int16, out=bits)


def _step(width: int) -> int:
    """By how many words windows of this size move."""
    return max(1, width // 4)


def _fingerprints(running: np.ndarray, width: int, step: int) -> np.ndarray:
    """SimHash of every ``step``-th window of ``width`` words."""
    counts = running[:, width::step] - running[:, :-width:step]
    packed = np.packbits(counts > width // 2, axis=0, bitorder="little")
    return np.ascontiguousarray(packed.T).view(np.uint64).ravel()


def _portions(offsets: np.ndarray, most_words: int = 200_000):
    """Runs of whole texts with a bounded number of words, or one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most_words, "right")) - 1
        last = max(first + 1, last)
        yield first, last
        first = last


class ItemIndex:
    """Benchmark items by length class, with a Hamming index and shingle weights."""

    def __init__(self, items: list[np.ndarray], size: int, similarity: float):
        self.items, self.size, self.similarity = items, size, similarity
        grams = [np.unique(shingles(i, size)) for i in items]
        every, count = np.unique(np.concatenate(grams or [np.zeros(0, np.uint64)]), return_counts=True)
        weight = np.log1p(len(items) / np.maximum(count, 1))
        self.grams = [dict(zip(g.tolist(), weight[np.searchsorted(every, g)].tolist())) for g in grams]
        classes = defaultdict(list)
        for k, item in enumerate(items):
            if len(item):
                classes[self._width(len(item))].append(k)
        self.classes = {}
        for width, members in sorted(classes.items()):
            shifts = range(_step(width))
            prints = np.concatenate([_fingerprints(_running_bits(items[k]), width, 1)[: len(shifts)] for k in members])
            places = np.array([(k, shift) for k in members for shift in shifts])
            self.classes[width] = places, prints, [_BlockIndex(values) for values in self._blocks(prints)]

    @staticmethod
    def _width(length: int) -> int:
        """The length class: the largest that fits the item from each of its first words; at most 2**14 words."""
        width, longer = 1, 2
        while longer + _step(longer) - 1 <= length and longer < 1 << 14:
            width, longer = longer, longer * 4 // 3 + 1
        return width

    @staticmethod
    def _blocks(prints: np.ndarray) -> list[np.ndarray]:
        return list(prints.view(np.uint16).reshape(-1, BLOCKS).T.astype(np.int64))

    def search(self, words: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity and its first word for each (text, item) pair that matches.

        The texts lie one after the other in ``words``; windows across their borders don't count.
        """
        found: dict[tuple[int, int], tuple[float, int, int]] = {}
        running, grams = _running_bits(words), shingles(words, self.size)
        for width, (members, prints, indexes) in self.classes.items():
            if width > len(words):
                break
            step = _step(width)
            windows = _fingerprints(running, width, step)
            for place, member, distance in self._near(windows, prints, indexes):
                row = int(np.searchsorted(offsets, place * step, "right")) - 1
                first, last = int(offsets[row]), int(offsets[row + 1])
                if place * step + width > last:
                    continue
                item, shift = members[member].tolist()
                start = place * step - shift - first
                share = self._share(words[first:last], grams[first : max(first, last + 1 - self.size)], start, item)
                match = share, -distance, max(0, start)
                if share >= self.similarity and match > found.get((row, item), (0.0, 0, 0)):
                    found[row, item] = match
        return {pair: (share, start) for pair, (share, _, start) in found.items()}

    @classmethod
    def _near(cls, windows: np.ndarray, prints: np.ndarray, indexes: list[_BlockIndex], part: int = 16_384):
        """Each (window, fingerprint, distance) within the radius, once."""
        for first in range(0, len(windows), part):
            some, found = windows[first : first + part], [np.zeros(0, np.int64)]
            for index, values in zip(indexes, cls._blocks(some)):
                for place, member in index.pairs(values):
                    close = np.bitwise_count(some[place] ^ prints[member]) <= RADIUS
                    found.append(place[close] * len(prints) + member[close])
            place, member = np.divmod(np.unique(np.concatenate(found)), len(prints))
            yield from zip((place + first).tolist(), member.tolist(), np.bitwise_count(some[place] ^ prints[member]).tolist())

    def _share(self, text: np.ndarray, grams: np.ndarray, start: int, item: int) -> float:
        """Weight of the item's shingles that the window from ``start`` on holds, as a share."""
        weights, length = self.grams[item], len(self.items[item])
        if length < self.size:
            window = shingles(text[max(0, start) : max(0, start + length)], self.size)
        else:
            slack = max(1, length // 10)
            window = grams[max(0, start - slack) : max(0, start + length + slack + 1 - self.size)]
        return sum(weights.get(g, 0.0) for g in set(window.tolist())) / sum(weights.values())


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 5,
    similarity: float = 0.8,
    part_words: int = PART_WORDS,
) -> DataFrame:
    """``id, item, similarity, start_word``: a row for each document and benchmark item it holds.

    The similarity is the weight of the item's ``size``-word shingles found in one window of the
    document, as a share of all; rarer shingles weigh more. A-Z is lower-cased. ``start_word``
    counts from 0. Whole texts are searched. Null and empty texts and items match nothing, and an
    item shorter than ``size`` words must occur as it is. Repeated rows give repeated results. Tasks
    hold ``part_words`` words of the benchmark or little more; a larger one is searched for in parts, picked by
    a hash of the item's words, and rarity is then that within a part.
    """
    items = benchmark.select(
        F.col(item_col).alias("item"), word_hashes(lower_ascii(F.col(item_text_col))).alias("words")
    ).where("item is not null")
    n_words = items.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    parts = -(-n_words // part_words) or 1
    hashed = docs.select(F.col(id_col), word_hashes(lower_ascii(F.col(text_col))).alias("words"))
    of_part = lambda k: items.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == k)
    found = [_search(hashed, of_part(k), id_col, item_col, size, similarity) for k in range(parts)]
    return reduce(DataFrame.union, found)


def _search(hashed: DataFrame, items: DataFrame, id_col: str, item_col: str, size: int, similarity: float) -> DataFrame:
    """Matches of one part of the benchmark, which every task holds."""
    rows = items.collect()
    names = pa.array([r.item for r in rows])
    shared = hashed.sparkSession.sparkContext.broadcast([np.array(r.words, np.int64) for r in rows])

    def search(batches):
        index = ItemIndex(shared.value, size, similarity)
        for batch in batches:
            values, offsets = list_rows(batch.column(1))
            hits = [
                (first + row, item, share, start)
                for first, last in _portions(offsets)
                for (row, item), (share, start) in index.search(
                    values[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                ).items()
            ]
            if hits:
                row, item, share, start = map(list, zip(*hits))
                columns = [batch.column(0).take(pa.array(row)), names.take(pa.array(item)), pa.array(share), pa.array(start, pa.int64())]
                yield pa.record_batch(columns, [id_col, item_col, "similarity", "start_word"])

    schema = hashed.select(id_col).schema.add(item_col, items.schema["item"].dataType).add("similarity", "double").add("start_word", "long")
    return hashed.mapInArrow(search, schema)
