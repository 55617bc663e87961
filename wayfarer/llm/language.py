"""Language identification by compression.

One raw-content zstandard dictionary is filled per language from labelled texts. A text belongs to
the language whose dictionary compresses it best; how much smaller its best encoding is than the
next one tells how sure the choice is.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHER_THAN_LETTERS = re.compile(r"[\W\d_]+")
UNDETERMINED = "und"


def _letters(text: str) -> str:
    """The lower-cased words; marks and digits say nothing about a language."""
    return OTHER_THAN_LETTERS.sub(" ", text.lower()).strip()


def fit_language_dictionaries(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 200,
    dictionary_bytes: int = 8_000,
) -> dict[str, bytes]:
    """A dictionary per language, the most frequent language first.

    At most ``rows_per_language`` texts of each language are sampled, in the order of a text hash, and
    read whole. The dictionary holds the words that most of them have, the commonest last, where the
    compressor finds them for the fewest bytes. Rows with a null text or language and texts without a letter are
    left out. Without any labelled text the result is empty.
    """
    usable = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    rows = usable.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language)
    words: dict[str, Counter] = {lang: Counter() for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for row in rows.select("lang", "text").toLocalIterator():
        words[row.lang].update(set(_letters(row.text).split()))
    by_use = lambda found: sorted(found, key=lambda w: (found[w], w))
    return {lang: " ".join(by_use(found)).encode()[-dictionary_bytes:] + b" " for lang, found in words.items()}


def _compressors(dictionaries: dict[str, bytes], level: int):
    found = []
    for content in dictionaries.values():
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level)
        found.append(zstandard.ZstdCompressor(level=level, dict_data=data, write_dict_id=False).compress)
    return found


def identify_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text_col: str = "text",
    min_margin: float = 0.0,
    window_bytes: int = 500,
    level: int = 9,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    The whole text is compressed window by window, so that no window is explained by the text
    before it. Equal sizes go to the more frequent language. ``und`` with score 0 stands for a null
    text, a text without a letter, and one whose best size is less than ``min_margin`` (a share of
    the best size) below the next. Columns named ``lang_pred`` or ``score`` are replaced; all
    others are kept.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    names = list(dictionaries)

    def choose(text: str | None, compressors) -> tuple[str, float]:
        letters = _letters(text or "")
        # Numbers such as fractions pass for word characters, but are no letters.
        if not names or not any(map(str.isalpha, letters)):
            return UNDETERMINED, 0.0
        data = letters.encode()
        parts = [data[k : k + window_bytes] for k in range(0, len(data), window_bytes)]
        sizes = [sum(len(compress(p)) for p in parts) for compress in compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = [s for k, s in enumerate(sizes) if k != best]
        if others and min(others) - sizes[best] < min_margin * sizes[best]:
            return UNDETERMINED, 0.0
        return names[best], 1 / (1 + sum(math.exp((sizes[best] - s) / 2) for s in others))

    def identify(batches):
        compressors = _compressors(dictionaries, level)
        for batch in batches:
            found = [choose(t.as_py(), compressors) for t in batch.column(0)]
            yield pa.record_batch(
                [
                    *batch.columns[1:],
                    pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64()),
                ],
                [*batch.schema.names[1:], "lang_pred", "score"],
            )

    renamed = docs.select(F.col(text_col).alias("_text"), *kept)
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return renamed.mapInArrow(identify, schema)
