"""BPE with word ends, by dynamic programming over the prefixes of a word.

The encoding of every prefix has one last token, and a token can be it only if it goes with the last
token of what stands before it: merged in order of rank, no pair may form across their boundary. So
one pass over a word finds the last token of each prefix, and the way back from the end gives the
ids. The tokens that end at a position come from a suffix automaton of the vocabulary. Time grows in
proportion to a word's length, whatever the word.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.bpe import NO_RANK, PairTable, _portions

#: Bits that hold a base symbol (a byte, or a byte that ends a word) and a token id in a lookup key.
SYMBOL_BITS, ID_BITS = 9, 17
#: Words up to this length are encoded side by side, longer ones on their own.
SHORT = 40
#: These split words in Python, but are no white space in Unicode.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def suffix_automaton(words: list[list[int]]) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """An automaton of every substring of the words.

    Returns the steps (``state << SYMBOL_BITS | symbol`` to the next state), each state's suffix link
    and longest length, and the state at which each word ends as a whole.
    """
    steps, link, span, ends = [{}], [-1], [0], []

    def add(length: int, after: dict[int, int], suffix: int) -> int:
        steps.append(after)
        link.append(suffix)
        span.append(length)
        return len(span) - 1

    def redirect(state: int, symbol: int, old: int | None, new: int) -> int:
        while state >= 0 and steps[state].get(symbol) == old:
            steps[state][symbol] = new
            state = link[state]
        return state

    def split(state: int, symbol: int) -> int:
        """The state for the longest string of ``state`` and the symbol, taken out of a longer one's if need be."""
        found = steps[state][symbol]
        if span[found] == span[state] + 1:
            return found
        short = add(span[state] + 1, dict(steps[found]), link[found])
        link[found] = short
        redirect(state, symbol, found, short)
        return short

    for word in words:
        state = 0
        for symbol in word:
            if symbol in steps[state]:
                state = split(state, symbol)
                continue
            new = add(span[state] + 1, {}, 0)
            meeting = redirect(state, symbol, None, new)
            if meeting >= 0:
                link[new] = split(meeting, symbol)
            state = new
        ends.append(state)
    flat = {state << SYMBOL_BITS | symbol: to for state, after in enumerate(steps) for symbol, to in after.items()}
    return flat, link, span, ends


class WordEncoder:
    """Encodes and decodes texts by a tokenizer file with merges and an end-of-word mark.

    Texts are composed (NFC) and lower-cased, and white space is dropped, as the file asks. Special
    tokens in a text get their own ids.
    """

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        vocabulary, mark = model["vocab"], model["end_of_word_suffix"]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.tokens = [t for t, _ in sorted((vocabulary | self.special).items(), key=lambda item: item[1])]
        self.match = regex.compile(tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.inner = [vocabulary[c] for c in byte_characters()]
        self.final = [vocabulary[c + mark] for c in byte_characters()]
        #: The order of merges is that of the ids they make, so ids serve as ranks.
        self.merges = {vocabulary[a] << ID_BITS | vocabulary[b]: vocabulary[a + b] for a, b in pairs}
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in pairs}
        self.fitting: dict[int, bool] = {}
        #: Ids of pieces between white space; special tokens stand behind a line break, which no piece has.
        self.known: dict[str, bytes] = {}
        symbols = {i: [k] for k, i in enumerate(self.inner + self.final)}
        for token, (a, b) in sorted(self.parts.items()):
            # A token whose own characters merge in another way never occurs.
            if a in symbols and b in symbols and not self._merge_across(a, b, token):
                symbols[token] = symbols[a] + symbols[b]
        self.steps, self.link, self.span, ends = suffix_automaton(list(symbols.values()))
        self.token_at = dict(zip(ends, symbols))
        #: The longest suffix of each state, itself included, that is a token.
        self.ending = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.span.__getitem__):
            self.ending[state] = state if state in self.token_at else self.ending[self.link[state]]
        keys = np.array(list(self.steps), np.int64)
        pairs = keys >> SYMBOL_BITS << 32 | keys & (1 << SYMBOL_BITS) - 1
        self.table = PairTable(pairs, np.array(list(self.steps.values()), np.int32))
        tokens = [self.token_at.get(state, 0) for state in range(len(self.link))]
        self.arrays = [np.array(c, np.int32) for c in (self.link, self.span, self.ending, tokens, self.inner + self.final)]

    def _merge_across(self, left: int, right: int, before: int) -> bool:
        """Whether a pair forms across the boundary of two tokens by a merge that ranks below ``before``.

        The pieces next to the boundary grow by the merges that built the two tokens. Of equal merges
        the leftmost comes first, so a pair across wins against one within the right token only.
        """
        lefts, rights = [left], [right]
        while lefts[-1] in self.parts:
            lefts.append(self.parts[lefts[-1]][1])
        while rights[-1] in self.parts:
            rights.append(self.parts[rights[-1]][0])
        a, b = lefts.pop(), rights.pop()
        while True:
            a_ends, b_ends = lefts[-1] if lefts else before, rights[-1] if rights else before
            merged = self.merges.get(a << ID_BITS | b, before)
            if merged < before and merged < a_ends and merged <= b_ends:
                return True
            if lefts and (a_ends <= b_ends or not rights):
                a = lefts.pop()
            elif rights:
                b = rights.pop()
            else:
                return False

    def _fits(self, pair: int) -> bool:
        """Whether the second token of a pair can follow the first, ``first << ID_BITS | second``."""
        found = self.fitting.get(pair)
        if found is None:
            left, right = pair >> ID_BITS, pair & (1 << ID_BITS) - 1
            found = self.fitting[pair] = not self._merge_across(left, right, 1 << ID_BITS)
        return found

    def _encode_long(self, data: bytes) -> bytes:
        """Ids of one word as little-endian 32-bit numbers."""
        steps, link, span, ending, token_at = self.steps, self.link, self.span, self.ending, self.token_at
        symbols = [*data[:-1], data[-1] + 256]
        last, start = [0], [0]
        state = length = 0
        for end, symbol in enumerate(symbols, 1):
            while (found := steps.get(state << SYMBOL_BITS | symbol)) is None:
                state = link[state]
                length = span[state]
            state, length = found, length + 1
            match = ending[state]
            if span[match] > length:
                match = ending[link[match]]
            while (before := end - span[match]) and not self._fits(last[before] << ID_BITS | token_at[match]):
                match = ending[link[match]]
            last.append(token_at[match])
            start.append(before)
        ids = []
        while end:
            ids.append(last[end])
            end = start[end]
        return np.array(ids[::-1], "<i4").tobytes()

    def _encode_short(self, words: list[bytes]) -> list[bytes]:
        """The same for many words, given from long to short, one position of all at a time."""
        link, span, ending, token_at, _ = self.arrays
        sizes = np.array([len(w) for w in words])
        width = int(sizes[0])
        symbols = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width).astype(np.int32)
        symbols[np.arange(len(words)), sizes - 1] += 256
        last = np.zeros((len(words), width + 1), np.int64)
        start = np.zeros((len(words), width + 1), np.int64)
        state = np.zeros(len(words), np.int32)
        length = np.zeros(len(words), np.int32)
        for end in range(1, width + 1):
            n = int(np.searchsorted(-sizes, -end, "right"))
            symbol, state, length = symbols[:n, end - 1], state[:n], length[:n]
            found = self.table.find(state, symbol)
            lost = np.flatnonzero(found == NO_RANK)
            while len(lost):
                state[lost] = link[state[lost]]
                length[lost] = span[state[lost]]
                found[lost] = self.table.find(state[lost], symbol[lost])
                lost = lost[found[lost] == NO_RANK]
            state, length = found, length + 1
            match = ending[state]
            match = np.where(span[match] > length, ending[link[match]], match)
            rows = np.arange(n)
            while len(rows):
                before, token = end - span[match], token_at[match]
                pairs, place = np.unique(last[rows, before] << ID_BITS | token, return_inverse=True)
                good = (before == 0) | np.array([self._fits(p) for p in pairs.tolist()])[place]
                last[rows[good], end], start[rows[good], end] = token[good], before[good]
                rows, match = rows[~good], ending[link[match[~good]]]
        return self._trace(last, start, sizes)

    def _trace(self, last: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Follow the starts of the last tokens back from each word's end."""
        ids, column, rows, at = np.zeros(last.shape, "<i4"), last.shape[1], np.arange(len(sizes)), sizes
        counts = np.zeros(len(sizes), int)
        while len(rows):
            column -= 1
            ids[rows, column] = last[rows, at]
            counts[rows] += 1
            at = start[rows, at]
            rows, at = rows[at > 0], at[at > 0]
        data, width = ids.tobytes(), 4 * last.shape[1]
        return [data[end - 4 * n : end] for end, n in zip(range(width, len(data) + 1, width), counts.tolist())]

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen before."""
        parts = {piece: self.match(piece) for piece in pieces}
        words = sorted(set().union(*parts.values()).difference(self.known), key=lambda w: -len(w.encode()))
        data = [w.encode() for w in words]
        long = sum(len(d) > SHORT for d in data)
        self.known.update(zip(words, map(self._encode_long, data[:long])))
        if data[long:]:
            self.known.update(zip(words[long:], self._encode_short(data[long:])))
        for piece, found in parts.items():
            if len(found) != 1 or found[0] != piece:
                self.known[piece] = b"".join(map(self.known.__getitem__, found))

    def _pieces(self, text: str) -> list[str]:
        """What stands between white space, special tokens apart."""
        if "<|" in text:
            parts = self.specials(text)
            if len(parts) > 1:
                return [p for k, part in enumerate(parts) for p in (["\n" + part] if k % 2 else self._pieces(part))]
        if not text.isascii():
            # One character at a time, so a capital sigma at a word's end has no form of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str], most_known: int = 700_000) -> list[np.ndarray]:
        """Ids of each text as little-endian 32-bit numbers, none added at its ends."""
        for memory in (self.known, self.fitting):
            if len(memory) > most_known:
                memory.clear()
        self.known.update({"\n" + token: id_.to_bytes(4, "little") for token, id_ in self.special.items()})
        split = [self._pieces(text) for text in texts]
        self._learn(set().union(*split).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<i4") for pieces in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the vocabulary writes them, with word ends marked, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def read_word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file in JSON."""
    with open(path, encoding="utf-8") as file:
        return WordEncoder(json.load(file))


def encode_word_texts(
    docs: DataFrame, encoder: WordEncoder, id_cols: list[str], text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """``id_cols``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, on request, ``ids``.

    Every whole text is encoded and its ids decoded again. The hashes are lowercase hex: of the
    decimal ids joined by single spaces, and of the decoded text in UTF-8. A null text counts as
    empty, and so does one of white space only. Repeated rows are returned as often as they came;
    columns not named are not read. The encoder is broadcast; its size is that of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    names = [*id_cols, "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]
    decimals = [str(k) for k in range(len(encoder.tokens))]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def encode(batches):
        encoder = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for part in _portions(texts):
                found = encoder.encode(texts[part])
                columns = [
                    pa.array([len(ids) for ids in found], pa.int64()),
                    pa.array([digest(" ".join(map(decimals.__getitem__, ids.tolist()))) for ids in found], pa.string()),
                    pa.array([digest(encoder.decode(ids)) for ids in found], pa.string()),
                ]
                if with_ids:
                    columns.append(pa.array(found, pa.list_(pa.int32())))
                kept = batch.slice(part.start, part.stop - part.start)
                yield pa.record_batch([*kept.columns[1:], *columns], names)

    made = [F.lit(0).cast("long"), F.lit(""), F.lit(""), *[F.array(F.lit(0))] * with_ids]
    schema = docs.select(*id_cols, *[c.alias(n) for c, n in zip(made, names[len(id_cols) :])]).schema
    return docs.select(F.col(text_col).alias("_text"), *id_cols).mapInArrow(encode, schema)
