"""The corpus operators applied to a folder of tables.

Each job takes a session and a folder holding ``documents``, ``pages``, ``labels`` and
``benchmark`` as Parquet datasets, and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.bpe import encode_texts, read_ranks
from wayfarer.llm.decontaminate import find_benchmark_passages
from wayfarer.llm.language import fit_language_dictionaries, identify_language
from wayfarer.llm.line_dedup import remove_repeated_passages
from wayfarer.llm.main_text import extract_main_text, fit_tag_costs
from wayfarer.llm.ngram_join import ngram_components
from wayfarer.llm.quality_model import fit_quality_rules, score_quality
from wayfarer.llm.quality_rules import passes, quality_ledger
from wayfarer.llm.text import held_out
from wayfarer.llm.toxicity import fit_toxicity, score_toxicity
from wayfarer.llm.url_filter import Rule, judge_urls
from wayfarer.llm.word_bpe import encode_word_texts, read_word_encoder

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: About how many labelled rows a classifier is fitted on; twice as many are a hard limit.
LABELLED_ROWS = 10_000


def labelled_documents(
    spark: SparkSession, folder: str, label: str, folds: int, fold: int, rows: int = LABELLED_ROWS
) -> DataFrame:
    """Texts of about ``rows`` rows with the named label, without the held-out fold.

    The rows are picked from the labels by a hash of their ids, so no other text is moved.
    """
    usable = _table(spark, folder, "labels").select("doc_id", label)
    usable = usable.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    share = min(1.0, rows / max(1, usable.count()))
    steps = 1 << 40
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < int(share * steps)).limit(2 * rows)
    return _table(spark, folder, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    dictionaries = fit_language_dictionaries(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document under 3-word shingles and a Jaccard similarity of 0.9."""
    return ngram_components(_table(spark, folder, "documents"), size=3, similarity="0.9")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages")
    return extract_main_text(pages, fit_tag_costs(pages), ["page_id", "url"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    model = fit_toxicity(labelled_documents(spark, folder, "toxic", 4, 2))
    docs = _table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "text")
    return score_toxicity(docs, model, ["doc_id", "held_out"])


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of every document; the rank file is in ``tokenizer_dir``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encode_texts(_table(spark, folder, "documents"), ranks, ["doc_id"])


def word_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of every document under the tokenizer with word ends."""
    encoder = read_word_encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE))
    return encode_word_texts(_table(spark, folder, "documents"), encoder, ["doc_id"])


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page address."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES, ["page_id"])


def quality_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document and the verdicts of the base and the strict policy."""
    ledger = quality_ledger(_table(spark, folder, "documents"), ["doc_id"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select("doc_id", *names, (~passes("base")).alias("base_failed"), passes("strict").alias("kept"), "failed")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    model = fit_quality_rules(labelled_documents(spark, folder, "quality", 5, 0))
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id"), 5, 0))
    return score_quality(docs, model, ["doc_id", "held_out"])
