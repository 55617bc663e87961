"""Shared beginnings of conversations, as the nodes of a prefix tree with what sharing them saves.

Conversations are dealt out in the order of their turns, so that each shard holds neighbours in the
tree, whatever share of them begins alike or is equal. A shard numbers its turns densely, packs them
into a double-array trie and sums up the nodes. Only the nodes on the way to a shard's first and last conversation
can stand in another shard, too; they are merged over all shards, and everything below is done.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import list_rows
from wayfarer.session import ensure_checkpoint_dir

#: Conversations and turns of a shard, together; bounds a task's memory, not the result.
SHARD_SIZE = 1_000_000
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PART = (
    "path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, "
    + ", ".join(f"{c} long" for c in _COUNTS)
    + ", ends_sha256 string, bytes long, first_end long, members string"
)


class DoubleArrayTrie:
    """Sequences of small numbers; the child of slot ``s`` by ``n`` is ``base[s] + n``, whose ``check`` is ``s``."""

    def __init__(self, numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0] = self.top = self.full = 0
        width = int(numbers.max(initial=0)) + 1
        rows, slots = np.flatnonzero(lengths > 0), np.zeros(len(lengths), np.int64)
        depth = 0
        while len(rows):
            pairs, place = np.unique(slots[rows] * width + numbers[starts[rows] + depth], return_inverse=True)
            slots[rows] = self._pack(*np.divmod(pairs, width))[place]
            depth += 1
            rows = rows[lengths[rows] > depth]

    def _reserve(self, end: int) -> None:
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate((self.base, np.zeros(more, np.int64)))
            self.check = np.concatenate((self.check, np.full(more, -1)))

    def _free(self, wanted: int) -> np.ndarray:
        """The lowest free slots."""
        window = 4 * wanted + 1024
        while True:
            self._reserve(self.full + window)
            free = self.full + np.flatnonzero(self.check[self.full : self.full + window] < 0)
            if len(free) >= wanted:
                self.full = int(free[0])
                return free[:wanted]
            window *= 2

    def _pack(self, parents: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Find slots for the children of several parents, given by parent and number."""
        slots = np.empty(len(parents), np.int64)
        first = np.flatnonzero(np.concatenate(([True], parents[1:] != parents[:-1])))
        sizes = np.diff(np.concatenate((first, [len(parents)])))
        for at, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            steps = numbers[at : at + size] - numbers[at]
            tries = self._free(max(1, min(64, 4096 // size)))
            self._reserve(max(self.top, int(tries[-1])) + int(steps[-1]) + 2)
            fits = np.flatnonzero((self.check[tries[:, None] + steps] < 0).all(axis=1))
            own = (tries[fits[0]] if len(fits) else self.top + 1) + steps
            self.check[own] = parents[at]
            self.top = max(self.top, int(own[-1]))
            slots[at : at + size] = own
        # An only child goes anywhere, so these fill the gaps.
        alone = first[sizes == 1]
        if len(alone):
            own = self._free(len(alone))
            self.check[own] = parents[alone]
            self.top = max(self.top, int(own[-1]))
            slots[alone] = own
        self.base[parents] = slots - numbers
        return slots

    def walk(self, numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """From the root down, the sequences that go on and the slots they reach."""
        rows, slots, depth = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), 0
        while len(rows):
            yield rows, slots
            on = lengths[rows] > depth
            rows, above = rows[on], slots[on]
            slots = self.base[above] + numbers[starts[rows] + depth]
            if (self.check[slots] != above).any():
                raise KeyError("a sequence isn't in the trie")
            depth += 1


def _dense_turns(keys: np.ndarray, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Numbers for the turns in the order in which the levels of the tree have them, so siblings stay close."""
    _, high = np.unique(keys[0::2], return_inverse=True)
    _, low = np.unique(keys[1::2], return_inverse=True)
    order = np.lexsort((rows, depths))
    codes = high * np.int64(len(keys)) + low
    _, first, place = np.unique(codes[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    turns = np.empty(len(order), np.int64)
    turns[order] = rank[place]
    return turns


def _paths(keys: np.ndarray) -> list[bytes]:
    """A name for each beginning of one conversation, the empty one included."""
    digest, found = hashlib.sha256(), []
    for k in range(0, len(keys) + 1, 2):
        found.append(digest.digest()[:16])
        digest.update(keys[k : k + 2].tobytes())
    return found


def _shard_nodes(ids: np.ndarray, keys: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """The nodes of neighbouring conversations; what may be shared with other shards has a ``path``."""
    starts, lengths = ends[:-1], np.diff(ends)
    row_of = np.repeat(np.arange(len(ids)), lengths)
    turns = _dense_turns(keys, row_of, np.arange(len(row_of)) - starts[row_of])
    trie = DoubleArrayTrie(turns, starts, lengths)
    levels = list(trie.walk(turns, starts, lengths))
    rows, slots = (np.concatenate(part) for part in zip(*levels))
    depths = np.repeat(np.arange(len(levels)), [len(r) for r, _ in levels])
    nodes, place = np.unique(slots, return_inverse=True)

    count, depth, size = np.bincount(place), np.zeros(len(nodes), int), np.zeros(len(nodes), int)
    depth[place] = depths
    deeper = depths > 0
    size[place[deeper]] = sizes[starts[rows[deeper]] + depths[deeper] - 1]
    smallest = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(smallest, place, ids[rows])
    parent = np.searchsorted(nodes, trie.check[nodes])
    path = np.full(len(nodes), None, object)
    for row in {0, len(ids) - 1}:
        path[place[rows == row]] = _paths(keys[2 * starts[row] : 2 * ends[row + 1]])
    done = np.array([p is None for p in path])

    children = np.bincount(parent[done], minlength=len(nodes))
    leaves, saved = (done & (children == 0)).astype(int), np.where(done, (count - 1) * size, 0)
    by_depth = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[by_depth], np.arange(len(levels) + 1))
    for level in range(len(levels) - 1, 0, -1):
        own = by_depth[bounds[level] : bounds[level + 1]]
        own = own[done[own]]
        np.add.at(leaves, parent[own], leaves[own])
        np.add.at(saved, parent[own], saved[own])

    over = np.flatnonzero(depths == lengths[rows])
    over = over[np.lexsort((rows[over], place[over]))]
    ended, first = np.unique(place[over], return_index=True)
    members, digest = np.full(len(nodes), None, object), np.full(len(nodes), NO_MEMBERS, object)
    first_end = np.full(len(nodes), None, object)
    names = ids[rows[over]].tolist()
    for node, a, b in zip(ended.tolist(), first.tolist(), [*first[1:].tolist(), len(names)]):
        text = ",".join(map(str, names[a:b]))
        if done[node]:
            digest[node] = hashlib.sha256(text.encode()).hexdigest()
        else:
            members[node], first_end[node] = text, names[a]
    above = np.where(depth > 0, path[parent], None)
    known = pa.array(smallest[parent], mask=np.array([p is not None for p in above]) | (depth == 0))
    columns = [
        pa.array(path, pa.binary()), pa.array(above, pa.binary()), smallest, depth, known, count, children, leaves,
        saved, pa.array(digest, pa.string()), size, pa.array(first_end, pa.int64()), pa.array(members, pa.string()),
    ]
    return pa.record_batch(columns, [part.split()[0] for part in _PART.split(", ")])


def _pack_shards(batches):
    """Cut the ordered conversations of a task into shards."""
    held, weight = [], 0
    for batch in batches:
        step = 1000
        for k in range(0, batch.num_rows, step):
            part = batch.slice(k, step)
            held.append(part)
            weight += part.num_rows + len(part.column(2).flatten())
            if weight >= SHARD_SIZE:
                yield _shard(held)
                held, weight = [], 0
    if weight:
        yield _shard(held)


def _shard(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(held)
    keys, _ = list_rows(rows.column(1))
    sizes, ends = list_rows(rows.column(2))
    return _shard_nodes(rows.column(0).to_numpy(), keys, ends, sizes)


def _digests(batches):
    """Checksums of the members of shared nodes; a node's parts arrive one after the other, smallest first."""
    path, digest = None, None
    for batch in batches:
        found = []
        for new, text in zip(batch.column(0).to_pylist(), batch.column(2)):
            if new != path:
                if path is not None:
                    found.append((path, digest.hexdigest()))
                path, digest = new, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.as_py().encode())
        yield pa.record_batch([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.binary(), pa.string()))], ["path", "all_ends"])
    if path is not None:
        yield pa.record_batch([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "all_ends"])


def _sum_shared(batches):
    """Complete the nodes that shards share: the deepest first, each adds what it has to its parent."""
    nodes = pd.concat(list(batches) or [pd.DataFrame()], ignore_index=True)
    if len(nodes):
        rows = nodes.sort_values("depth", ascending=False).to_dict("records")
        at = {bytes(r["path"]): r for r in rows}
        for row in rows:
            row["saved_tokens"] += (row["n_convs"] - 1) * row["bytes"]
            row["n_leaves"] += row["n_children"] == 0
            above = at.get(bytes(row["parent_path"])) if row["depth"] else None
            row["parent_conv_id"] = above and above["conv_id"]
            if above:
                above["n_children"] += 1
                above["n_leaves"] += row["n_leaves"]
                above["saved_tokens"] += row["saved_tokens"]
        yield pd.DataFrame(rows).astype({"parent_conv_id": "Int64"})


def gather_turns(table: DataFrame) -> DataFrame:
    """``conv_id, turns`` from a table with one row per turn (``conv_id, turn, role, text``).

    Turns are ordered by number, without one first, then by role and text. A missing role or text is
    empty. Rows without ``conv_id`` are left out; repeated rows stay.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = table.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``conversations`` has a number ``conv_id`` and ``turns``, an array of ``role`` and ``text`` that may be
    empty; missing values are empty texts and other columns are not read. A node's members
    are the conversations that begin with it. Returned per node: ``conv_id``, its smallest member;
    ``depth``, its number of turns; ``parent_conv_id``, null for the root; ``n_convs``, its members;
    ``n_children``; ``n_leaves``, the nodes without children below it, itself included; ``saved_tokens``, the
    UTF-8 bytes of last texts that need not be kept once per member, summed over it and all below;
    ``ends_sha256`` over the comma-joined ids, in ascending order, of the members without further turns.
    Without conversations there is no node. Turns are told apart by 128-bit hashes.

    A conversation's turns are gathered as hashes in one row. The nodes that shards share are at most two ways from
    the root per shard, so one task completes them.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    hashed = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.flatten(
            F.transform("turns", lambda t: F.array(F.xxhash64(role(t), text(t)), F.xxhash64(F.lit(1), text(t), role(t))))
        ).alias("keys"),
        F.transform("turns", lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"),
    )
    ordered = hashed.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    parts = ordered.mapInArrow(_pack_shards, _PART).checkpoint()
    open_parts = parts.where("path is not null")
    ends = (
        open_parts.where("members is not null")
        .select("path", "first_end", "members")
        .repartition("path")
        .sortWithinPartitions("path", "first_end")
        .mapInArrow(_digests, "path binary, all_ends string")
    )
    merged = open_parts.groupBy("path").agg(
        *[F.any_value(c).alias(c) for c in ("parent_path", "depth", "bytes")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in _COUNTS],
    )
    merged = merged.join(ends, "path", "left").withColumn("ends_sha256", F.coalesce("all_ends", F.lit(NO_MEMBERS)))
    merged = merged.drop("all_ends").withColumn("parent_conv_id", F.lit(None).cast("long"))
    shared = merged.repartition(1).mapInPandas(_sum_shared, merged.schema).checkpoint()
    parents = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("shared_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    own = parts.where("path is null").join(parents, "parent_path", "left")
    own = own.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_conv_id"))
    return own.select(*columns).union(shared.select(*columns))
