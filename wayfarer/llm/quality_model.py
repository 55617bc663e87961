"""A quality classifier made of a few weighted rules over text statistics.

Shallow trees are grown on labelled texts. Every path from a root to a node is a rule, a
conjunction of thresholds on statistics. A lasso logistic regression keeps the rules that earn a
weight. The fitted ensemble is compiled into one Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import words

Condition = tuple[str, str, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Conjunctions of (statistic, comparison, threshold) with weights; ``bias`` is the rest."""

    rules: tuple[tuple[tuple[Condition, ...], float], ...]
    bias: float


def text_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """``keep`` and the statistics of every whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    removed = lambda pattern: F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))
    rows = docs.select(
        *keep,
        words(text).alias("_words"),
        F.greatest(F.char_length(text), F.lit(1)).alias("_chars"),
        removed(r"\p{Lu}+").alias("_upper"),
        removed(r"[^\p{L}\s]+").alias("_marks"),
        removed(r"[0-9]+").alias("_digits"),
        removed(r"\n+").alias("_breaks"),
        removed(r"[.,;:?]+").alias("_stops"),
    )
    count = F.greatest(F.size("_words"), F.lit(1))
    statistics = {
        "words": F.size("_words"),
        "chars_per_word": F.col("_chars") / count,
        "distinct_words": F.size(F.array_distinct(F.transform("_words", lambda w: F.xxhash64(w)))) / count,
        "upper_share": F.col("_upper") / F.col("_chars"),
        "marks_per_word": F.col("_marks") / count,
        "digit_share": F.col("_digits") / F.col("_chars"),
        "lines_per_word": F.col("_breaks") / count,
        "stops_per_word": F.col("_stops") / count,
    }
    names = [f"_{name}_stat" for name in statistics]
    return rows.select(*keep, *[c.cast("double").alias(n) for n, c in zip(names, statistics.values())]), names


def _paths(node, names: list[str], above: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    found = {above} if above else set()
    if node.subtreeDepth() == 0:
        return found
    name, threshold = names[node.split().featureIndex()], node.split().threshold()
    found |= _paths(node.leftChild(), names, (*above, (name, "<=", threshold)))
    return found | _paths(node.rightChild(), names, (*above, (name, ">", threshold)))


def _holds(rule: tuple[Condition, ...]) -> Column:
    parts = [F.col(n) <= t if sign == "<=" else F.col(n) > t for n, sign, t in rule]
    out = parts[0]
    for part in parts[1:]:
        out = out & part
    return out


def fit_quality_rules(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 10_000,
    trees: int = 12,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Learn the ensemble from labelled texts.

    At most ``sample_rows`` rows are used, in the order of a text hash; null labels are left out.
    Without rows of both labels the ensemble has no rule and gives the share of good rows.
    """
    usable = labelled.select(
        F.col(text_col).alias("text"), F.xxhash64(text_col).alias("order"), F.col(label_col).cast("double").alias("label")
    ).where("label is not null")
    statistics, names = text_statistics(usable, ["order", "label"])
    rows = statistics.orderBy("order", "label", *names).limit(sample_rows).collect()
    good = sum(r.label > 0 for r in rows)
    if good in (0, len(rows)):
        share = (good + 0.5) / (len(rows) + 1)
        return RuleEnsemble((), log(share / (1 - share)))
    spark = labelled.sparkSession
    sample = spark.createDataFrame(rows, statistics.schema).coalesce(1)
    table = sample.select("label", array_to_vector(F.array(*names)).alias("features")).cache()
    grown = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, minInstancesPerNode=5).fit(table)
    table.unpersist()
    rules = sorted(set().union(*[_paths(tree._java_obj.rootNode(), names) for tree in grown.trees]))
    table = sample.select("label", array_to_vector(F.array(*[_holds(r).cast("double") for r in rules])).alias("features")).cache()
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60, standardization=False).fit(table)
    table.unpersist()
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(tuple((r, w) for r, w in zip(rules, weights) if w), float(lasso.intercept))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, keep: list[str], text_col: str = "text", threshold: float = 0.3
) -> DataFrame:
    """``keep``, ``score`` (0 to 1) and ``predicted`` (1 from the threshold on) for every row.

    Null and empty texts are scored as texts without words. Columns in ``keep`` are returned
    as they are.
    """
    rows, _ = text_statistics(docs, keep, text_col)
    total = F.lit(model.bias)
    for rule, weight in model.rules:
        total = total + F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
    rows = rows.select(*keep, (1 / (1 + F.exp(-total))).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
