"""Narrative requests and their generation.

A narrative is written from a small table: one entity's yearly history, or
one year's top earners. Each table is rendered as delimited text inside one
aggregation per entity or year (its size is bounded by the number of periods
or by k), then wrapped in a request. Generation maps whole partitions of
requests through a writer created once per partition, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wayfarer.functions.labels import plain_number

FIELD_DELIMITER = "|"


def _field(c: Column, decimals: int) -> Column:
    return F.coalesce(plain_number(c, decimals), F.lit(""))


def _render(
    trend: DataFrame,
    entity: str,
    period: str,
    fields: list[tuple[str, int]] | None,
    delimiter: str,
) -> DataFrame:
    fields = fields or [("value", 2), ("previous_value", 2), ("ratio", 4)]
    header = delimiter.join([period] + [c for c, _ in fields])
    line = F.concat_ws(
        delimiter, F.col(period).cast("string"), *[_field(F.col(c), d) for c, d in fields]
    )
    grouped = trend.groupBy(entity).agg(
        F.sort_array(F.collect_list(F.struct(F.col(period).alias("p"), line.alias("l")))).alias("__rows")
    )
    body = F.array_join(F.transform("__rows", lambda r: r.getField("l")), "\n")
    return grouped.select(
        entity,
        F.size("__rows").cast("int").alias("lines"),
        F.concat(F.lit(header + "\n"), body).alias("text"),
        F.element_at("__rows", 1).getField("p").alias("first_year"),
        F.element_at("__rows", -1).getField("p").alias("last_year"),
    )


def rows_to_text(
    trend: DataFrame,
    entity: str = "country_name",
    period: str = "year",
    fields: list[tuple[str, int]] | None = None,
    delimiter: str = FIELD_DELIMITER,
) -> DataFrame:
    """One text table per entity: a header line, then one line per period in order.

    ``fields`` lists (column, decimals) after the period; NULL prints as an
    empty field. Returns ``entity, lines, text``. The lines of an entity are
    gathered in one aggregation; there is one per period present, so the
    list is bounded by the period range.
    """
    return _render(trend, entity, period, fields, delimiter).select(entity, "lines", "text")


TREND_REQUEST = (
    "Source data, one line per year ({fields}):\n%s\n\n"
    "As a professional economist, write a conclusive narrative of how inbound "
    "tourism receipts of %s developed from %d to %d. Do not show any code."
)

RANKING_REQUEST = (
    "Source data, the five largest inbound tourism earners of %d, lowest first "
    "({fields}):\n%s\n\n"
    "As a professional economist, compare %s with the other economies listed and "
    "explain why it ranked first in %d. Do not show any code."
)


def trend_prompts(trend: DataFrame, entity: str = "country_name", period: str = "year") -> DataFrame:
    """One request per entity from its receipts history.

    ``trend`` holds the entity's yearly value, previous value and ratio; the
    rendered table and the first and last period come from one aggregation.
    """
    rendered = _render(trend, entity, period, None, FIELD_DELIMITER)
    template = TREND_REQUEST.replace("{fields}", "year|value|previous_value|ratio")
    return rendered.select(
        entity,
        "first_year",
        "last_year",
        F.format_string(template, "text", entity, "first_year", "last_year").alias("prompt"),
    )


def ranking_prompts(
    board: DataFrame,
    period: str = "year",
    entity: str = "country_name",
    value: str = "value",
) -> DataFrame:
    """One request per period from its top-k board, listed lowest first.

    ``board`` holds ``period, rank, entity, value`` rows; ``leader`` is the
    rank-1 entity.
    """
    line = F.concat_ws(FIELD_DELIMITER, F.col("rank").cast("string"), F.col(entity), _field(F.col(value), 2))
    grouped = board.groupBy(period).agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank").alias("r"), line.alias("l"))), asc=False).alias(
            "__rows"
        ),
        F.min(F.struct(F.col("rank").alias("r"), F.col(entity).alias("n"))).getField("n").alias("leader"),
    )
    text = F.concat(
        F.lit(f"rank{FIELD_DELIMITER}{entity}{FIELD_DELIMITER}{value}\n"),
        F.array_join(F.transform("__rows", lambda r: r.getField("l")), "\n"),
    )
    template = RANKING_REQUEST.replace("{fields}", f"rank|{entity}|{value}")
    return grouped.select(
        period,
        "leader",
        F.format_string(template, F.col(period), text, F.col("leader"), F.col(period)).alias("prompt"),
    )


def model_requests(trends: DataFrame, rankings: DataFrame, max_tokens: int = 400, temperature: float = 0.7) -> DataFrame:
    """The prompts of both kinds as requests that a hosted model can work through later.

    ``request_id`` is derived from the request's kind and key, so a rerun gives each
    request the same id and answers can be matched to requests.
    """
    key = ["kind", "country_name", "year"]
    trend = trends.select(
        F.lit("trend").alias("kind"), "country_name", F.lit(None).cast("int").alias("year"), F.col("prompt").alias("content")
    )
    ranking = rankings.select(
        F.lit("ranking").alias("kind"), F.lit(None).cast("string").alias("country_name"), "year", F.col("prompt").alias("content")
    )
    return trend.unionByName(ranking).select(
        F.sha2(F.to_json(F.struct(*key)), 256).alias("request_id"),
        *key,
        F.lit("user").alias("role"),
        "content",
        F.lit(max_tokens).alias("max_tokens"),
        F.lit(temperature).alias("temperature"),
    )


Writer = Callable[[list[str]], list[str]]
#: Takes the most tokens of a text and the sampling temperature, and returns a writer with these settings.
WriterFactory = Callable[[int, float], Writer]


def narrate(
    requests: DataFrame,
    writer_factory: WriterFactory,
    prompt: str = "prompt",
    output: str = "narrative",
    max_tokens: int = 400,
    temperature: float = 0.7,
    concurrency: int | None = None,
) -> DataFrame:
    """Add a generated text column to every request row.

    ``writer_factory`` is called once per partition on the executors with ``max_tokens`` and
    ``temperature``, and returns a function from a list of prompts to a list of texts, such as
    a client of a hosted model. Results are not deterministic with a real model and task retries
    repeat calls, so callers should write the result once and read it back.
    ``concurrency`` bounds the number of partitions, and so the number of
    writers calling a model host at the same time.
    """
    schema = StructType(list(requests.schema.fields) + [StructField(output, StringType(), True)])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = writer_factory(max_tokens, temperature)
        for pdf in batches:
            texts = writer([p if isinstance(p, str) else "" for p in pdf[prompt].tolist()])
            yield pdf.assign(**{output: texts})

    if concurrency:
        requests = requests.repartition(concurrency)
    return requests.mapInPandas(run, schema)
