"""Byte-level BPE over whole columns of text, with numpy matrices of padded pieces.

A text is cut by the tokenizer's split pattern. Distinct pieces go into matrices of byte ids, one
per length bucket. In each round every row merges its leftmost pair of lowest rank, looked up in a
hash table of pairs, and closes the gap; rows without a pair left are done. That takes as many rounds as a
piece has merges, each over the whole row, so very long pieces keep their pairs in a queue instead.
"""

from __future__ import annotations

import base64
import hashlib
import heapq

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
#: Bytes from which a piece is merged on its own.
LONG_PIECE = 2048
_PADDING, _EMPTY = np.int32(-1), np.int64(-1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class PairTable:
    """Open-addressed hash table from two adjacent ids to the id they merge into."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, _EMPTY)
        self.values = np.full(1 << self.bits, NO_RANK)
        left, slot = np.arange(len(pairs)), self._slot(pairs)
        while len(left):
            free = self.keys[slot] == _EMPTY
            self.keys[slot[free]] = pairs[left[free]]
            placed = self.keys[slot] == pairs[left]
            self.values[slot[placed]] = merged[left[placed]]
            left, slot = left[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        mixed = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; a pair with padding, or none in the table, has ``NO_RANK``."""
        pairs = (first.astype(np.int64) << 32 | second.astype(np.int64)).ravel()
        found = np.full(len(pairs), NO_RANK)
        left = np.flatnonzero(second.ravel() >= 0)
        slot = self._slot(pairs[left])
        while len(left):
            key = self.keys[slot]
            hit = key == pairs[left]
            found[left[hit]] = self.values[slot[hit]]
            on = ~hit & (key != _EMPTY)
            left, slot = left[on], (slot[on] + 1) & (len(self.keys) - 1)
        return found.reshape(first.shape)


class BytePairEncoder:
    """Encodes and decodes texts by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, most_cells: int = 2_000_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.most_cells = most_cells
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        self.known_pairs = dict(pairs)
        table = np.array(pairs, np.int64).reshape(-1, 2)
        self.pairs = PairTable(table[:, 0].copy(), table[:, 1].astype(np.int32))
        self.known: dict[str, bytes] = {}

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of about one length, as little-endian 32-bit numbers."""
        width = max(map(len, pieces))
        ids = np.full((len(pieces), width), _PADDING)
        for row, piece in zip(ids, pieces):
            row[: len(piece)] = self.byte_ids[np.frombuffer(piece, np.uint8)]
        done = [b""] * len(pieces)
        owner, ranks = np.arange(len(pieces)), self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(owner):
            rows = np.arange(len(owner))
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(owner), int)
            lowest = ranks[rows, at] if ranks.shape[1] else np.full(len(owner), NO_RANK)
            open_ = lowest < NO_RANK
            ended = ids[~open_]
            data, row = ended.astype("<i4").tobytes(), 4 * ids.shape[1]
            for k, (piece, used) in enumerate(zip(owner[~open_].tolist(), (ended >= 0).sum(axis=1).tolist())):
                done[piece] = data[k * row : k * row + 4 * used]
            owner, ids, ranks, at, lowest = owner[open_], ids[open_], ranks[open_], at[open_], lowest[open_]
            if not len(owner):
                break
            rows = np.arange(len(owner))
            ids[rows, at] = lowest
            keep = np.ones(ids.shape, bool)
            keep[rows, at + 1] = False
            ids = ids[keep].reshape(len(owner), -1)
            keep = np.ones(ranks.shape, bool)
            keep[rows, at] = False
            ranks = ranks[keep].reshape(len(owner), -1)
            for side in (at - 1, at):
                some = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[some, side[some]] = self.pairs.find(ids[some, side[some]], ids[some, side[some] + 1])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece: lowest rank first, then from the left."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.find(ids[:-1], ids[1:]).tolist()
        ids = ids.tolist()
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        queue = [(rank, k, k + 1) for k, rank in enumerate(ranks) if rank < NO_RANK]
        heapq.heapify(queue)
        # A merged pair lives on in its left place; an entry counts while both places hold what they held.
        ranks.append(NO_RANK)
        while queue:
            rank, left, right = heapq.heappop(queue)
            if ids[left] < 0 or after[left] != right or ranks[left] != rank:
                continue
            ids[left], ids[right] = rank, -1
            after[left] = after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            for place in (before[left], left):
                if place >= 0 and after[place] < len(ids):
                    ranks[place] = self.known_pairs.get(ids[place] << 32 | ids[after[place]], NO_RANK)
                    if ranks[place] < NO_RANK:
                        heapq.heappush(queue, (ranks[place], place, after[place]))
                elif place >= 0:
                    ranks[place] = NO_RANK
        return np.array([i for i in ids if i >= 0], "<i4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen before, bucket by bucket."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            rank = self.ranks.get(data)
            if rank is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(data) >= LONG_PIECE:
                self.known[piece] = self._merge_long(data)
            else:
                buckets.setdefault(len(data) if len(data) < 16 else 1 << len(data).bit_length(), []).append((piece, data))
        for width, members in buckets.items():
            step = max(1, self.most_cells // width)
            for k in range(0, len(members), step):
                part = members[k : k + step]
                self.known.update(zip([p for p, _ in part], self._merge([d for _, d in part])))

    def encode(self, texts: list[str], most_known: int = 1_000_000) -> list[np.ndarray]:
        """Ids of each text as little-endian 32-bit numbers, without special tokens."""
        if len(self.known) > most_known:
            self.known.clear()
        split = [self.split(text) for text in texts]
        self._learn(set().union(*split).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<i4") for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _portions(texts: list[str], most_chars: int = 2_000_000):
    """Slices of whole texts with a bounded number of characters, or one longer text."""
    start = chars = 0
    for k, text in enumerate(texts):
        if k > start and chars + len(text) > most_chars:
            yield slice(start, k)
            start, chars = k, 0
        chars += len(text)
    yield slice(start, len(texts))


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], id_cols: list[str], text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """``id_cols``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, on request, ``ids``.

    Every whole text is encoded and its ids decoded again. The hashes are lowercase hex: of the ids
    as little-endian unsigned 32-bit integers, and of the decoded bytes. A null text counts as
    empty. The table of ranks is broadcast; its size is that of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    names = [*id_cols, "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]

    def encode(batches):
        encoder = BytePairEncoder(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for part in _portions(texts):
                found = encoder.encode(texts[part])
                columns = [
                    pa.array([len(ids) for ids in found], pa.int64()),
                    pa.array([hashlib.sha256(ids.tobytes()).hexdigest() for ids in found], pa.string()),
                    pa.array([hashlib.sha256(encoder.decode(ids)).hexdigest() for ids in found], pa.string()),
                ]
                if with_ids:
                    columns.append(pa.array(found, pa.list_(pa.int32())))
                kept = batch.slice(part.start, part.stop - part.start)
                yield pa.record_batch([*kept.columns[1:], *columns], names)

    made = [F.lit(0).cast("long"), F.lit(""), F.lit(""), *[F.array(F.lit(0))] * with_ids]
    schema = docs.select(*id_cols, *[c.alias(n) for c, n in zip(made, names[len(id_cols) :])]).schema
    return docs.select(F.col(text_col).alias("_text"), *id_cols).mapInArrow(encode, schema)
