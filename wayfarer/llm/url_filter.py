"""URL verdicts from host rules and a tree of path templates.

Rules decide the URLs they fit. These labelled URLs also teach a tree per host: path segments that
vary are wildcards, so that a template stands for many URLs, and branches that don't differ in
their share of blocked URLs are merged. A URL that no rule fits is blocked if the smoothed share of
its template is high.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import lower_ascii

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, URL_PARTS, 1)), F.regexp_extract(url, URL_PARTS, 2)


def _fitting_rule(rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = host & F.col("path").startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _path_templates(paths: DataFrame, common_share: float) -> DataFrame:
    """Add ``template``: the path's segments, with ``*`` for those that vary at their place of the host."""
    places = paths.select("host", "n", F.posexplode("segments").alias("place", "segment"))
    counts = places.groupBy("host", "place", "segment").agg(F.sum("n").alias("own"))
    totals = places.groupBy("host", "place").agg(F.sum("n").alias("all"))
    common = counts.join(totals, ["host", "place"]).where(F.col("own") >= common_share * F.col("all"))
    name = lambda place, segment: F.concat(place.cast("string"), F.lit("/"), segment)
    common = common.groupBy("host").agg(F.collect_list(name(F.col("place"), F.col("segment"))).alias("common"))
    fixed = lambda segment, place: F.array_contains("common", name(place, segment))
    template = F.transform("segments", lambda segment, place: F.when(fixed(segment, place), segment).otherwise("*"))
    return paths.join(common, "host", "left").withColumn("template", template).drop("common", "segments")


def _block_estimates(paths: DataFrame, prior_share: float, prior_weight: float, similar_z: float) -> DataFrame:
    """``host, path, estimate``: the blocked share down the tree of templates."""
    steps = F.transform(
        F.sequence(F.lit(0), F.size("template")), lambda depth: F.xxhash64("host", F.slice("template", F.lit(1), depth))
    )
    templates = paths.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    way = templates.select("host", "template", "n", "hits", F.posexplode(steps).alias("depth", "node"))
    nodes = way.groupBy("node").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    above = way.select("host", "template", "depth", "node").join(nodes, "node")
    above = above.groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("depth", "n", "hits"))).alias("nodes"))

    def descend(estimate, node):
        error = F.sqrt(F.greatest(estimate * (1 - estimate), F.lit(0.01)) / node["n"])
        distinct = F.abs(node["hits"] / node["n"] - estimate) > similar_z * error
        own = (node["hits"] + prior_weight * estimate) / (node["n"] + prior_weight)
        return F.when(distinct, own).otherwise(estimate)

    estimates = above.select("host", "template", F.aggregate("nodes", F.lit(prior_share), descend).alias("estimate"))
    return paths.join(estimates, ["host", "template"]).select("host", "path", "estimate")


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    id_cols: list[str],
    url_col: str = "url",
    prior_share: float = 0.2,
    prior_weight: float = 5.0,
    block_from: float = 0.5,
    common_share: float = 0.02,
    similar_z: float = 1.96,
) -> DataFrame:
    """``id_cols``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row.

    A rule fits its host and all subdomains if the path starts with the rule's; the longest wins.
    Other URLs are judged by a tree per host, whose branches are path segments of any depth. A segment
    seen in less than ``common_share`` of the URLs that reach its place is a wildcard. A branch has the
    share of blocked URLs in it, smoothed by ``prior_weight`` URLs of its parent's share; a URL that no rule fits counts
    as ``prior_share`` of a block, so a few blocked sections don't speak for the rest of a host. A
    branch within ``similar_z`` standard errors of its parent is merged with its like and takes the parent's share.
    A URL is blocked from a share of ``block_from`` on. A null or malformed URL has an empty host and path.
    """
    host, path = split_url(F.col(url_col))
    rule, verdict = _fitting_rule(rules)
    urls = pages.select(*id_cols, host.alias("host"), path.alias("path"))
    urls = urls.withColumns({"rule": rule, "decided": verdict})
    hits = F.when(F.col("decided").isNull(), prior_share).otherwise((F.col("decided") == "block").cast("double"))
    paths = urls.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum(hits).alias("hits"), F.count("decided").alias("decided")
    )
    # A path has an empty start before its first slash.
    paths = paths.withColumn("segments", F.slice(F.split("path", "/"), F.lit(2), F.greatest(F.size(F.split("path", "/")) - 1, F.lit(0))))
    estimates = _block_estimates(_path_templates(paths, common_share), prior_share, prior_weight, similar_z)
    blocked = estimates.where(F.col("estimate") >= block_from).select("host", "path", F.lit("block").alias("learned"))
    return urls.join(blocked, ["host", "path"], "left").select(
        *id_cols, "host", "path", "rule", F.coalesce("decided", "learned", F.lit("allow")).alias("verdict")
    )
