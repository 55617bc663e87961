"""Jaccard join of documents on word n-grams, as a T-occurrence search over inverted lists.

Two texts link when their shingle sets share enough elements, so a text's partners are the
documents that occur often enough in the inverted lists of its shingles. DivideSkip sets the
longest of those lists aside, merges only the short ones and probes the long ones by binary
search for the few documents that are left. The join does so in two steps:

1. Each distinct set offers only the short lists that a partner can't avoid: with a required
   overlap T, its ``n - T + 1`` rarest shingles. Sets that meet in such a list, are of like size
   and differ in few enough bits of a parity sketch (a lower bound of the true difference) may
   link. They form candidate clusters.
2. Each cluster gets its whole shingle sets once and runs the DivideSkip search on them.

Shingles travel as packed arrays of short names, and inverted lists with the same members are kept
once, so what moves stays well below the texts' own size. Names that two shingles share only bring
more candidates.

Equal sets are one node from the start, so copies of one text never meet each other. Both steps
return spanning links, never all pairs of a cluster, and large lists and clusters are dealt out
in pairs of blocks.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.key_filter import mark_possible
from wayfarer.llm.text import list_rows, lower_ascii, mix, shingles, sorted_groups, word_hashes
from wayfarer.session import ensure_checkpoint_dir

#: How many of the most frequent shingles are ranked last; it bounds a broadcast, not the result.
RANKED_SHINGLES = 100_000
#: Sets of one inverted list, and shingles of one cluster, that a task compares as a block.
LIST_BLOCK, CLUSTER_BLOCK = 1_000, 500_000
#: A shingle's short name: the part of the inverted lists it belongs to, by its lowest bits, and its 32 highest bits.
PART_BITS = 10
NAME = np.dtype([("part", "<u2"), ("key", "<u4")])


class Forest:
    """Union-find over the rows of one block; the smallest index is the root."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = self.parent[self.parent[k]]
            k = self.parent[k]
        return int(k)

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)


def least_overlap(a, b, similarity: Fraction):
    """Shared shingles that sets of sizes ``a`` and ``b`` need to reach the similarity."""
    top, bottom = similarity.numerator, similarity.numerator + similarity.denominator
    return -(-top * (a + b) // bottom)


def set_signature(grams: np.ndarray) -> int:
    """One number for a set of shingles, whatever their order."""
    return int(np.add.reduce(mix(grams ^ np.uint64(len(grams)))).view(np.int64))


def _hashed(texts: DataFrame) -> DataFrame:
    return texts.select("id", word_hashes(lower_ascii(F.col("text"))).alias("words"))


def _gram_sets(batches, size: int):
    for batch in batches:
        values, offsets = list_rows(batch.column(batch.num_columns - 1))
        yield batch, [np.unique(shingles(values[a:b], size)) for a, b in zip(offsets, offsets[1:])]


def _parity_sketch(grams: np.ndarray) -> bytes:
    """Per bit, whether an odd number of shingles fall on it; about half as many bits as shingles."""
    bits = 1 << min(15, max(8, (len(grams) // 2).bit_length()))
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _unavoidable(n: int, similarity: Fraction) -> int:
    """How many shingles of a set any partner shares at least one of."""
    return min(n, n + 1 + -n * similarity.numerator // similarity.denominator)


def _names(grams: np.ndarray) -> np.ndarray:
    names = np.empty(len(grams), NAME)
    names["part"] = grams & np.uint64((1 << PART_BITS) - 1)
    names["key"] = grams >> np.uint64(32)
    return names


def _numbers(names: np.ndarray) -> np.ndarray:
    return names["key"].astype(np.int64) << PART_BITS | names["part"]


def _deal(names: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row per part, with its keys and the matching values of each other column as packed arrays."""
    order = np.argsort(names["part"], kind="stable")
    parts, starts = np.unique(names["part"][order], return_index=True)
    bounds = np.append(starts, len(names))
    packed = []
    for values in (names["key"], *columns):
        offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
        packed.append(pa.Array.from_buffers(pa.binary(), len(parts), [None, offsets, pa.py_buffer(values[order])]))
    return pa.record_batch([pa.array(parts.astype(np.int32)), *packed], ["part", "keys", "nodes"][: len(packed) + 1])


def _gathered(dealt: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` to each part's number and its packed arrays."""
    def gather(batches):
        for batch, bounds in sorted_groups(batches, 1):
            for a, b in zip(bounds, bounds[1:]):
                arrays = [b"".join(c.slice(a, b - a).to_pylist()) for c in batch.columns[1:]]
                yield work(batch.column(0)[int(a)].as_py(), *arrays)

    return dealt.repartition("part").sortWithinPartitions("part").mapInArrow(gather, schema)


def _frequent_shingles(hashed: DataFrame, size: int, similarity: Fraction) -> np.ndarray:
    """Numbers of the most frequent shingles, rarest first, counted over every document."""
    def low_shingles(batches):
        for _, sets in _gram_sets(batches, size):
            grams = [s[: _unavoidable(len(s), similarity)] for s in sets]
            yield _deal(_names(np.concatenate(grams or [np.zeros(0, np.uint64)])))

    def count(part: int, keys: bytes) -> pa.RecordBatch:
        found, counts = np.unique(np.frombuffer(keys, np.uint32), return_counts=True)
        many = counts > 8
        return pa.record_batch([found[many].astype(np.int64) << PART_BITS | part, counts[many]], ["gram", "count"])

    dealt = hashed.select("words").mapInArrow(low_shingles, "part int, keys binary")
    rows = (
        _gathered(dealt, count, "gram long, count long")
        .orderBy(F.desc("count"), "gram")
        .limit(RANKED_SHINGLES)
        .collect()
    )
    return np.array([r.gram for r in reversed(rows)], np.int64)


def _profiles(hashed: DataFrame, size: int, similarity: Fraction, frequent) -> DataFrame:
    """Per document: its set's node and size, a parity sketch and its rarest shingles."""
    def profile(batches):
        ranked = frequent.value
        order = np.argsort(ranked)
        known = ranked[order]
        for batch, sets in _gram_sets(batches, size):
            rare = []
            for grams in sets:
                names = _names(grams)
                numbers = _numbers(names)
                at = np.minimum(np.searchsorted(known, numbers), max(len(known) - 1, 0))
                common = known[at] == numbers if len(known) else np.zeros(len(grams), bool)
                need = _unavoidable(len(grams), similarity)
                first = names[~common][:need]
                if len(first) < need:
                    last = np.argsort(order[at[common]], kind="stable")[: need - len(first)]
                    first = np.concatenate((first, names[common][last]))
                rare.append(first.tobytes())
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([set_signature(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_parity_sketch(s) for s in sets], pa.binary()),
                    pa.array(rare, pa.binary()),
                ],
                ["id", "node", "n", "sketch", "rare"],
            )

    kind = hashed.schema["id"].dataType.simpleString()
    return hashed.mapInArrow(profile, f"id {kind}, node long, n long, sketch binary, rare binary")


def _block_pairs(rows: DataFrame, key: list[str], weight, limit: int) -> DataFrame:
    """Add ``low, high``: each two members of a key meet in one pair of blocks at least."""
    sizes = rows.groupBy(*key).agg(F.count("*").alias("members"), F.sum(weight).alias("weight"))
    sizes = sizes.where("members > 1").select(*key, F.ceil(F.col("weight") / limit).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (
        rows.join(sizes, key)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("own", "other", "blocks")
    )


def _fold(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, the longer ones folded to the shortest."""
    width = min(map(len, sketches)) // 8
    return np.stack(
        [np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width), axis=0) for s in sketches]
    )


def _inverted_lists(profiles: DataFrame) -> DataFrame:
    """``gram, node`` of every list with two sets or more; lists with the same members are one."""
    def postings(batches):
        for batch in batches:
            nodes, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            rare = batch.column(1).take(pa.array(first)).to_pylist()
            owners = np.repeat(nodes, [len(r) // NAME.itemsize for r in rare])
            yield _deal(np.frombuffer(b"".join(rare), NAME), owners)

    def shared(part: int, keys: bytes, nodes: bytes) -> pa.RecordBatch:
        keys, nodes = np.frombuffer(keys, np.uint32), np.frombuffer(nodes, np.int64)
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        other = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
        keys, nodes = keys[other], nodes[other]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        members = mix(np.add.reduceat(mix(nodes.view(np.uint64)), starts) ^ sizes.astype(np.uint64)).view(np.int64)
        chosen = np.zeros(len(starts), bool)
        chosen[np.unique(members, return_index=True)[1]] = True
        chosen = np.repeat(chosen & (sizes > 1), sizes)
        return pa.record_batch([np.repeat(members, sizes)[chosen], nodes[chosen]], ["gram", "node"])

    dealt = profiles.where("n > 0").select("node", "rare").mapInArrow(postings, "part int, keys binary, nodes binary")
    return _gathered(dealt, shared, "gram long, node long").distinct()


def _candidate_links(profiles: DataFrame, similarity: Fraction) -> DataFrame:
    """Spanning links between sets that share a short list and may be similar enough."""
    nodes = profiles.where("n > 0").groupBy("node").agg(F.any_value("n").alias("n"), F.any_value("sketch").alias("sketch"))
    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(1 / float(similarity)))).cast("int")
    lists = _inverted_lists(profiles).join(nodes.select("node", "n"), "node").checkpoint()
    lists = lists.withColumn("band", F.explode(F.array(band, band + 1)))
    lists = _block_pairs(lists, ["gram", "band"], F.lit(1), LIST_BLOCK)
    lists = lists.join(nodes.select("node", "sketch"), "node")

    def meet(batches):
        for batch, bounds in sorted_groups(batches, 4):
            sizes = batch.column(4).to_numpy()
            ids = batch.column(5).to_numpy()
            sketches = batch.column(6)
            found = []
            for a, b in zip(bounds, bounds[1:]):
                if b - a < 2:
                    continue
                n, bits = sizes[a:b], _fold(sketches[a:b].to_pylist())
                forest = Forest(b - a)
                for k in range(b - a - 1):
                    end = np.searchsorted(n, n[k] * similarity.denominator // similarity.numerator, "right")
                    if end <= k + 1:
                        continue
                    differ = np.bitwise_count(bits[k + 1 : end] ^ bits[k]).sum(axis=1)
                    both = n[k + 1 : end] + n[k]
                    for m in np.flatnonzero(differ <= both - 2 * least_overlap(both, 0, similarity)):
                        if forest.root(k) != forest.root(k + 1 + m):
                            forest.link(k, k + 1 + m)
                            found.append((ids[a + k], ids[a + k + 1 + m]))
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch([pairs[:, 0].copy(), pairs[:, 1].copy()], ["a", "b"])

    key = ["gram", "band", "low", "high"]
    return (
        lists.select(*key, "n", "node", "sketch")
        .repartition(*key)
        .sortWithinPartitions(*key, "n", "node")
        .mapInArrow(meet, "a long, b long")
    )


def divide_skip(sets: list[np.ndarray], similarity: Fraction) -> Forest:
    """Link sets of shingles, given by size from small to large, that reach the similarity.

    For each set, the lists of its shingles are divided: the longest are skipped, the short ones
    merged, and documents found in them often enough are looked up in the long ones.
    """
    forest = Forest(len(sets))
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    length = np.bincount(token)
    posting = np.sort(token * np.int64(len(sets)) + owner)
    starts = np.concatenate(([0], np.cumsum(length)))
    ends = np.cumsum(sizes)
    for k in range(1, len(sets)):
        mine = token[ends[k] - sizes[k] : ends[k]]
        mine = mine[np.argsort(length[mine], kind="stable")]
        need = -(-sizes[k] * similarity.numerator // similarity.denominator)
        skipped = int(need / (0.1 * np.log2(length[mine[-1]] + 1) + 1))
        skipped = min(skipped, need - 1)
        short, long = mine[: len(mine) - skipped], mine[len(mine) - skipped :]
        spans = length[short]
        at = np.repeat(starts[short] - np.concatenate(([0], np.cumsum(spans)[:-1])), spans) + np.arange(spans.sum())
        seen = np.bincount(posting[at] % len(sets), minlength=len(sets))[:k]
        for other in np.flatnonzero(seen >= need - skipped)[::-1]:
            if forest.root(k) == forest.root(other):
                continue
            wanted = long * np.int64(len(sets)) + other
            hits = posting[np.minimum(np.searchsorted(posting, wanted), len(posting) - 1)] == wanted
            if seen[other] + hits.sum() >= least_overlap(sizes[k], sizes[other], similarity):
                forest.link(k, other)
    return forest


def _cluster_links(
    clusters: DataFrame, profiles: DataFrame, texts: DataFrame, size: int, similarity: Fraction
) -> DataFrame:
    """Spanning links found by the DivideSkip search within each candidate cluster."""
    chosen = profiles.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.any_value("n").alias("n"))
    chosen = clusters.join(chosen, "node").checkpoint()
    members = _block_pairs(chosen, ["component"], F.col("n"), CLUSTER_BLOCK)
    hashed = _hashed(mark_possible(texts, chosen, "id").where("possible"))

    def search(batches):
        for batch, bounds in sorted_groups(batches, 3):
            nodes = batch.column(4).to_numpy()
            values, offsets = list_rows(batch.column(5))
            found = []
            for a, b in zip(bounds, bounds[1:]):
                sets, ids = [], []
                for k in range(a, b):
                    grams = np.unique(shingles(values[offsets[k] : offsets[k + 1]], size))
                    # An id that stands on several texts brings them all; only one has the node's set.
                    if set_signature(grams) == nodes[k] and (not ids or ids[-1] != nodes[k]):
                        sets.append(grams)
                        ids.append(nodes[k])
                if len(sets) > 1:
                    forest = divide_skip(sets, similarity)
                    found += [(ids[forest.root(k)], ids[k]) for k in range(len(ids)) if forest.root(k) != k]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch([pairs[:, 0].copy(), pairs[:, 1].copy()], ["a", "b"])

    key = ["component", "low", "high"]
    return (
        members.join(hashed, "id")
        .select(*key, "n", "node", "words")
        .repartition(*key)
        .sortWithinPartitions(*key, "n", "node")
        .mapInArrow(search, "a long, b long")
    )


def ngram_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, similarity: str = "0.8"
) -> DataFrame:
    """``id, n_shingles, component_id`` of each row: groups linked by n-gram Jaccard similarity.

    ``similarity`` is an exact decimal or fraction ("0.9", "4/5"). Texts are compared as sets of
    ``size``-word shingles, A-Z lower-cased; a shorter text is one shingle. The component is the
    smallest id reachable by links, the row's own included. Null, empty and blank texts have no
    shingles and link with nothing; a row with a null id keeps a null component, and its text joins
    no group. Repeated rows are returned as often as they came. Other columns are not read.
    Sets are told apart by a 64-bit signature.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    share = Fraction(similarity)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hashed = _hashed(texts)
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(hashed, size, share))
    profiles = _profiles(hashed, size, share, frequent).checkpoint()
    known = profiles.where("id is not null")
    clusters = connected_components(_candidate_links(known, share))
    links = _cluster_links(clusters, known, texts, size, share)
    groups = connected_components(links)
    nodes = known.where("n > 0").groupBy("node").agg(F.min("id").alias("first"))
    nodes = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = nodes.join(lowest, "component").select("node", "component_id")
    return (
        profiles.select("id", "node", "n")
        .join(named, "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
    )
