"""Word columns and array helpers shared by the corpus operators.

Words are split and hashed by Spark itself, so Python tasks receive arrays of
64-bit numbers instead of text wherever only word identity matters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space; every other character belongs to a word.
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The text's words in order; an empty array for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's decimal text falls in the held-out fold; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def list_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and row offsets of a list column, without a Python object per row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets.to_numpy())
    if column.null_count:
        lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), lengths, 0)
    return values, np.concatenate(([0], np.cumsum(lengths)))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that any of their bits can serve as a key."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; a shorter text is one shingle, an empty one has none."""
    hashes = hashes.view(np.uint64)
    if len(hashes) == 0:
        return hashes
    span = min(size, len(hashes))
    out = np.full(len(hashes) - span + 1, span, np.uint64)
    for k in range(span):
        out = mix(out + hashes[k : len(hashes) - span + 1 + k])
    return out


def sorted_groups(batches, keys: int):
    """Runs of rows that agree in their first ``keys`` columns, as ``(batch, bounds)``.

    The rows must arrive sorted by those columns. ``bounds`` holds the first row of each
    complete run and the end of the last; a run cut by a batch's end waits for the next.
    """
    held = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held is not None:
            batch = pa.concat_batches([held, batch])
        new = np.zeros(batch.num_rows, bool)
        new[0] = True
        for k in range(keys):
            column = batch.column(k).to_numpy(zero_copy_only=False)
            new[1:] |= column[1:] != column[:-1]
        starts = np.flatnonzero(new)
        held = batch.slice(starts[-1])
        if len(starts) > 1:
            yield batch, starts
    if held is not None:
        yield held, np.array([0, held.num_rows])
