"""Toxicity scores by compression distance.

Small zstandard dictionaries are trained on labelled texts in pairs: one of words that mark toxic texts,
one of ordinary words, near misses first. A window is one word within a fixed context that both
dictionaries know. A window that the toxic dictionary compresses better speaks for toxicity. How
many windows do so, and by how many bytes, is turned into a probability by calibrated weights. Each pair
is calibrated on texts that its dictionaries have not seen, and the pairs' verdicts are averaged.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run of letters. Plain ones have a branch of their own, as it is faster.
WORD = re.compile(r"[a-z]+[^\W\d_]*|[^\W\d_]+")
#: Ends both dictionaries, and stands before and after the word in every window: zstandard leaves short inputs as they
#: are and starts no match in the last bytes, where a short word would go unseen.
CONTEXT = b"0123456789 abcdefghijklmnopqrstuvwxyz 9876543210 "
#: Stands around every word, in dictionaries and windows. A match always starts with it, so a match costs the same in both
#: dictionaries, and every further letter that one of them knows saves a whole byte.
MARK = b" " + b"\t" * 10 + b" "
BEFORE, AFTER = CONTEXT + MARK, MARK + CONTEXT
#: Saved bytes of a word are counted up to this many.
DEEPEST = 8


@dataclass(frozen=True)
class ToxicityView:
    """A pair of dictionaries and the weights that turn its windows into log odds."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _count_words(text: str | None) -> Counter[str]:
    return Counter(WORD.findall((text or "").lower()))


def _stems(word: str) -> list[str]:
    return [word[:k] for k in range(4, min(len(word), 8))] + [word + " "]


def _dictionaries(texts: list[Counter[str]], labels: np.ndarray, size: int, least: int, lift: float) -> tuple[bytes, bytes]:
    """Words that are ``lift`` times as frequent in toxic texts, and the ordinary ones most like them."""
    stems, words = (Counter(), Counter()), (Counter(), Counter())
    for found, label in zip(texts, labels):
        words[label].update(found.keys())
        stems[label].update({s for w in found for s in _stems(w)})
    share = (len(labels) - labels.sum() + 1) / (labels.sum() + 1)
    strength = {s: n * share / (stems[0][s] + 1) for s, n in stems[1].items() if n >= least}
    marked = {s: v for s, v in strength.items() if v >= lift}
    score = lambda w: max((marked.get(s, 0) for s in _stems(w)), default=0)
    toxic = [w for w, n in words[1].items() if n > 1 and n * share / (words[0][w] + 0.5) >= lift / 2 and score(w)]
    toxic.sort(key=lambda w: (score(w) * words[1][w] ** 0.5, w))
    chosen = set(toxic)
    close = sorted((w for w in words[0] if w not in chosen and score(w)), key=lambda w: (words[0][w], w))
    common = sorted((w for w in words[0] if w not in chosen), key=lambda w: (words[0][w], w))
    join = lambda found, most: (" " + " ".join(found) + " ").encode()[-most:].replace(b" ", MARK)
    return join(toxic, size) + CONTEXT, join(close, size // 3) + join(common, size - size // 3) + CONTEXT


class _Distance:
    """How many bytes of a word the toxic dictionary saves; words of one batch are compressed once.

    A text's new words go through one dictionary after the other, as changing it for every word is slower.
    """

    def __init__(self, toxic: bytes, ordinary: bytes, level: int = 12):
        self.compress = []
        for content in (ordinary, toxic):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level)
            self.compress.append(zstandard.ZstdCompressor(level=level, dict_data=data, write_dict_id=False).compress)
        self.known: dict[str, int] = {}

    def forget(self, most: int = 1_000_000) -> None:
        if len(self.known) > most:
            self.known.clear()

    def features(self, words: Counter[str]) -> np.ndarray:
        known = self.known
        windows = {word: BEFORE + word.encode() + AFTER for word in words if word not in known}
        ordinary, toxic = ([len(compress(w)) for w in windows.values()] for compress in self.compress)
        known.update(zip(windows, (min(max(o - t, 0), DEEPEST) for o, t in zip(ordinary, toxic))))
        counts = [0.0] * (DEEPEST + 1)
        for word, n in words.items():
            counts[known[word]] += n
        beyond = np.cumsum(counts[::-1])[::-1]
        return np.concatenate((np.log1p(beyond[1:]), 5 * np.sqrt(beyond[1:] / (beyond[0] + 1)), [1.0]))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        weights = weights + np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + penalty * np.eye(len(weights)), slope)
    return weights


def fit_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 6_000,
    dictionary_bytes: int = 12_000,
    lift: float = 10.0,
    folds: int = 2,
) -> list[ToxicityView]:
    """Train a pair of dictionaries and its calibration for each fold of the labelled texts.

    At most ``sample_rows`` rows are read, in the order of a text hash. Each fold calibrates the
    dictionaries of the others, which hold ``dictionary_bytes`` of words each. Null texts and labels are
    left out, and a text with both labels counts as toxic. Without a text of either label every
    score is the share of toxic rows.
    """
    rows = (
        labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
        .where("text is not null and label is not null")
        .orderBy(F.xxhash64("text"), "text", "label")
        .limit(sample_rows)
        .collect()
    )
    unique = {r.text: int(r.label > 0) for r in rows}
    texts, labels = list(unique), np.array(list(unique.values()), int)
    words = [_count_words(t) for t in texts]
    if labels.sum() in (0, len(labels)):
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return [ToxicityView(CONTEXT, CONTEXT, (*[0.0] * (2 * DEEPEST), float(np.log(share / (1 - share)))))]
    fold, views = np.arange(len(texts)) % folds, []
    for own in range(folds):
        learn, unseen = np.flatnonzero(fold != own), np.flatnonzero(fold == own)
        least = max(2, round(0.012 * labels[learn].sum()))
        pair = _dictionaries([words[k] for k in learn], labels[learn], dictionary_bytes, least, lift)
        distance = _Distance(*pair)
        features = np.array([distance.features(words[k]) for k in unseen]).reshape(-1, 2 * DEEPEST + 1)
        views.append(ToxicityView(*pair, tuple(_logistic(features, labels[unseen]).tolist())))
    return views


def score_toxicity(
    docs: DataFrame, model: list[ToxicityView], id_cols: list[str], text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """``id_cols``, ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) for every row.

    Whole texts are scored. A null, empty or wordless text gets the score of a text without any
    telling window.
    """

    def score(batches):
        views = [(_Distance(v.toxic, v.ordinary), np.array(v.weights)) for v in model]
        for batch in batches:
            for distance, _ in views:
                distance.forget()
            counted = map(_count_words, batch.column(0).to_pylist())
            rows = [sum(d.features(words) @ w for d, w in views) / len(views) for words in counted]
            found = 1 / (1 + np.exp(-np.clip(np.array(rows, float), -30, 30)))
            yield pa.record_batch(
                [*batch.columns[1:], pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                [*id_cols, "score", "predicted"],
            )

    ids = docs.select(F.col(text_col).alias("_text"), *id_cols)
    schema = docs.select(*id_cols, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return ids.mapInArrow(score, schema)
