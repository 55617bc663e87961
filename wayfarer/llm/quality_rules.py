"""Quality rules as a ledger: one bit per rule, evaluated once per document.

The ledger keeps each document's measurements and a mask of the rules it fails. A policy is a
version of the rule set, given as a mask, so that applying another policy or asking what one rule
costs reads masks only and never a text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import SPACE_RUN, list_rows, shingles, words

SYMBOLS = "#*$%&|<>"


class QualityRule(NamedTuple):
    """A named condition over the measurements under which a document fails."""

    name: str
    fails: str


#: A rule's place is its bit; append new rules and never reorder them, or stored masks lose their meaning.
RULES = [
    QualityRule("too_short", "n_words < 20"),
    QualityRule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    QualityRule("many_symbols", "10 * n_symbols > 3 * n_words"),
    QualityRule("repeated_lines", "2 * n_dup_lines > n_lines"),
    QualityRule("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
]
POLICIES = {
    "base": ["too_short", "repeated_windows"],
    "strict": ["too_short", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length"],
}


def policy_mask(names: list[str], rules: list[QualityRule] = RULES) -> int:
    places = {rule.name: k for k, rule in enumerate(rules)}
    return sum(1 << places[name] for name in names)


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a document passes every rule of the named policy."""
    return F.col(failed).bitwiseAND(F.lit(policy_mask(POLICIES[policy])).cast("long")) == 0


def _repeated_words(hashes: np.ndarray, span: int) -> int:
    if len(hashes) <= span:
        return 0
    _, window, count = np.unique(shingles(hashes, span), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[window] > 1)
    edges = np.bincount(starts, minlength=len(hashes) + span + 1) - np.bincount(
        starts + span, minlength=len(hashes) + span + 1
    )
    return int((np.cumsum(edges) > 0).sum())


def quality_ledger(
    docs: DataFrame, id_cols: list[str], text_col: str = "text", rules: list[QualityRule] = RULES, window: int = 8
) -> DataFrame:
    """``id_cols``, the measurements and ``failed``, the mask of failed rules, for every row.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters of ``#*$%&|<>``,
    ``n_lines`` lines with a word, ``n_dup_lines`` those equal to an earlier line, and
    ``n_repeat_words`` the words inside windows of ``window`` words that occur more than once in the
    text. A null text has no words and zero everywhere.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        *id_cols,
        F.char_length(F.regexp_replace(text, SPACE_RUN, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.transform(worded, lambda x: F.xxhash64(x)).alias("lines"),
        F.transform(words(text), lambda w: F.xxhash64(w)).alias("words"),
    )
    rows = rows.select(
        *id_cols,
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "words",
    )

    def repeats(batches):
        for batch in batches:
            values, offsets = list_rows(batch.column(batch.num_columns - 1))
            found = [_repeated_words(values[a:b], window) for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.int64())], names)

    names = [*rows.columns[:-1], "n_repeat_words"]
    schema = rows.select(*rows.columns[:-1], F.lit(0).cast("long").alias("n_repeat_words")).schema
    bits = [F.when(F.expr(r.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, r in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return rows.mapInArrow(repeats, schema).withColumn("failed", failed)


def rule_ablations(ledger: DataFrame, policy: str, rules: list[QualityRule] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects."""
    mask = F.lit(policy_mask(POLICIES[policy])).cast("long")
    masks = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).count()
    bits = F.array(
        *[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << k).cast("long").alias("bit")) for k, r in enumerate(rules) if r.name in POLICIES[policy]]
    )
    both = masks.select("failed", "count", F.explode(bits).alias("b")).select("failed", "count", "b.*")
    count_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return both.groupBy("rule").agg(
        count_where(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("failing"),
        count_where(F.col("failed") == F.col("bit")).alias("only_this_rule"),
    )
