"""Removal of passages that repeat across documents, by windows of neighbouring lines.

From every line, the shortest window of lines that is long enough to be a passage is taken forwards
and backwards. Any longer passage that two documents share is the union of such windows, so
it is found from its first line to its last, wherever it stands. Only SHA-256 digests are grouped,
and equal digests stand for equal bytes; texts move once, to join the decisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import words
from wayfarer.session import ensure_checkpoint_dir

#: A line break before a line with words, so that blank lines stay with the line above them.
NEXT_LINE = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), NEXT_LINE)


def _computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns by a generated row, so that later lambdas read them instead of computing them for each element."""
    row = F.struct(*(c.alias(name) for name, c in columns.items()))
    return rows.withColumn("_row", F.explode(F.array(row))).select(*rows.columns, "_row.*")


def _windows(texts: DataFrame, min_words: int, paragraph_words: int) -> DataFrame:
    """``_id``, ``_hash``, ``start``, ``end`` and ``key`` of every window, lines counted from 0."""
    marks = F.transform(
        _lines(F.col("_text")),
        lambda x: F.struct(F.size(words(x)).alias("n"), F.unhex(F.sha2(F.substring_index(x, "\n", 1), 256)).alias("digest")),
    )
    rows = _computed(texts, marks=marks).drop("_text")
    # Each line gives a -1 and then its own number once for each word; more words than a window needs change nothing.
    slots = F.flatten(
        F.transform(
            "marks",
            lambda m, k: F.concat(F.array(F.lit(-1)), F.array_repeat(k, F.least(m["n"], F.lit(min_words)))),
        )
    )
    rows = _computed(rows, slots=slots)
    breaks = F.filter(F.transform("slots", lambda s, p: F.when(s < 0, p)), lambda p: p.isNotNull())
    rows = _computed(
        rows,
        line_of=F.filter("slots", lambda s: s >= 0),
        first_word=F.concat(F.transform(breaks, lambda p, k: p - k), F.array(F.size("slots") - F.size("marks"))),
    ).drop("slots")

    def forwards(m: Column, k: Column) -> Column:
        last = F.get("line_of", F.get("first_word", k) + min_words - 1)
        fits = last.isNotNull() & (k + 1 < F.size("marks"))
        return F.when(fits, F.struct(k.alias("start"), F.greatest(last, k + 1).alias("end")))

    def backwards(m: Column, k: Column) -> Column:
        first = F.get("line_of", F.get("first_word", k + 1) - min_words)
        return F.when(first.isNotNull() & (k > 0), F.struct(F.least(first, k - 1).alias("start"), k.alias("end")))

    alone = lambda m, k: F.when(m["n"] >= paragraph_words, F.struct(k.alias("start"), k.alias("end")))
    spans = F.array_distinct(F.concat(*(F.transform("marks", f) for f in (forwards, backwards, alone))))
    digests = lambda s: F.transform(F.slice("marks", s["start"] + 1, s["end"] - s["start"] + 1), lambda m: m["digest"])
    joined = lambda s: F.aggregate(digests(s), F.lit(b""), lambda key, d: F.concat(key, d))
    keyed = F.transform(
        F.filter(spans, lambda s: s.isNotNull()),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.unhex(F.sha2(joined(s), 256)).alias("key")),
    )
    return rows.select("_id", "_hash", F.inline(keyed))


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 20,
    paragraph_words: int = 50,
) -> DataFrame:
    """Every row with repeated passages taken out of its text, plus ``n_removed_lines``.

    A passage is a run of two or more lines with at least ``min_words`` words, or a single line of
    ``paragraph_words`` or more. Blank lines don't tell passages apart; each belongs to the line above
    it. Of equal passages the one in the smallest id stays, ties decided by a text hash and the
    place in the text; a null id comes first. Passages may overlap, so a line goes if any
    passage around it occurs earlier, and the first occurrence of a line always stays. Rows equal in id and
    text count as one document, and all of them keep or lose the same passages. A null text
    stays null, and a text that earlier ones hold completely becomes empty. All other columns are kept as they are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.withColumn("_hash", F.xxhash64(text_col)).withColumnRenamed(text_col, "_text").withColumnRenamed(id_col, "_id")
    windows = _windows(rows.select("_id", "_hash", "_text"), min_words, paragraph_words).checkpoint()
    place = F.struct("_id", "_hash", "start", "end")
    first = windows.groupBy("key").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    same_text = F.col("_id").eqNullSafe(F.col("first._id")) & F.col("_hash").eqNullSafe(F.col("first._hash"))
    again = (
        windows.join(first, "key")
        .where(~same_text | (F.col("start") > F.col("first.end")))
        .groupBy(F.col("_id").alias("_id2"), F.col("_hash").alias("_hash2"))
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    same_row = F.col("_id").eqNullSafe(F.col("_id2")) & F.col("_hash").eqNullSafe(F.col("_hash2"))
    joined = rows.join(again, same_row, "left").drop("_id2", "_hash2")
    joined = _computed(joined, lines=F.when(F.col("spans").isNotNull(), _lines(F.col("_text"))))
    gone = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"])))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    left = F.array_join(F.transform(kept, lambda k: F.get("lines", k)), "\n")
    joined = _computed(joined, left=F.when(F.col("spans").isNotNull(), left))
    some = F.col("left").rlike(r"[^\x20\x09-\x0D]")
    n_lines = lambda text: F.size(F.split(text, "\n"))
    removed = n_lines(F.col("_text")) - F.when(some, n_lines(F.col("left"))).otherwise(0)
    # A generated row keeps later filters on the new text above these expressions, not inside them.
    joined = _computed(
        joined,
        new_text=F.when(F.col("spans").isNull(), F.col("_text")).when(some, F.col("left")).otherwise(""),
        removed=F.when(F.col("spans").isNull(), 0).otherwise(removed),
    )
    source = {id_col: F.col("_id"), text_col: F.col("new_text")}
    names = [source.get(c, F.col(c)).alias(c) for c in docs.columns if c != "n_removed_lines"]
    return joined.select(*names, F.col("removed").alias("n_removed_lines"))
