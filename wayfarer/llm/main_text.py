"""Main text of web pages by the best-scoring stretch of markup.

A page is read as a sequence of words and tags. A word scores one point; a tag scores minus what
labelled pages teach: how much likelier it is outside the article than inside. Where a page marks its
article with an element, that labels the rest of the page: tags within it are nearly free, and words outside
cost a point each. One linear scan finds the contiguous stretch with the highest total, which is the article. Elements that are never part of one, such as
menus, forms, scripts and adverts, are left out by name.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea|noscript|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL | re.IGNORECASE,
)
ROLE = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words of a class, id or role, whose content is not part of an article.
ASIDE = frozenset("aside button dialog footer form head header iframe menu nav object select".split())
ASIDE_ROLES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header login"
    " menu modal nav navbar navigation newsletter notice popup promo promoted related search share sharing sidebar social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name such as ``comment-list``; in ``share-price``, another word gives the sense.
BOX_WORDS = frozenset(
    "area bar block bottom box button buttons container content group header inner item items left link links list main"
    " message outer page panel post posts right row section site slot top unit wrap wrapper".split()
)
ARTICLE = frozenset(["article", "main"])
#: With an unknown tag at half a point, an element with one word, such as a table's cell, breaks even.
UNKNOWN_TAG, LEAST_COST = 0.5, 0.01


def _is_aside(role: str) -> bool:
    """Whether a class, id or role names something beside the article and nothing else."""
    words = set(re.findall(r"[^\W\d_]+", role))
    return bool(words & ASIDE_ROLES) and words <= ASIDE_ROLES | BOX_WORDS


def _events(page: str) -> list[tuple[str, str, bool]]:
    """``(tag, text, left out)`` in page order: a tag such as ``p`` or ``/p``, or a run of text."""
    events, opened, partner, marked = [], {}, {}, []
    last = 0
    for found in MARKUP.finditer(page):
        if found.start() > last:
            events.append(("", page[last : found.start()]))
        last = found.end()
        if not found[3]:
            continue
        name = found[3].lower()
        if found[2]:
            if opened.get(name):
                partner[opened[name].pop()] = len(events)
        elif name not in VOID:
            opened.setdefault(name, []).append(len(events))
            roles = [name for m in ROLE.finditer(found[4]) for name in (m[1] or m[2] or m[3] or "").lower().split()]
            if name in ASIDE and not (name == "header" and any(opened.get(a) for a in ARTICLE)):
                marked.append(len(events))
            elif any(map(_is_aside, roles)) and name not in ("html", "body", *ARTICLE):
                marked.append(len(events))
        events.append((found[2] + name, ""))
    if last < len(page):
        events.append(("", page[last:]))
    skip = bytearray(len(events))
    end = 0
    for start in marked:  # an element that is never closed hides nothing
        stop = partner.get(start, start)
        if stop > end:
            begin = max(start, end)
            skip[begin : stop + 1] = b"\1" * (stop + 1 - begin)
            end = stop + 1
    return [(tag, text, bool(s)) for (tag, text), s in zip(events, skip)]


def learn_tag_costs(pages: list[str]) -> dict[str, float]:
    """What a tag costs, from pages that label their article with an element of its own.

    Tags in elements that are left out anyway say nothing about the rest of the page and don't count.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        depth = 0
        for tag, _, skipped in _events(page):
            name = tag.lstrip("/")
            if name in ARTICLE:
                depth += -1 if tag[0] == "/" else 1
            elif tag and not skipped:
                (inside if depth > 0 else outside)[name] += 1
    return {t: max(LEAST_COST, math.log((outside[t] + 0.5) / (inside[t] + 0.5))) for t in inside | outside}


def fit_tag_costs(pages: DataFrame, html_col: str = "html", sample_rows: int = 1_000) -> dict[str, float]:
    """Tag costs from at most ``sample_rows`` distinct labelled pages, in the order of a content hash.

    Only pages with a hash below a bound that fits their number are compared, so that few reach the driver.
    """
    page = F.col(html_col)
    labelled = pages.select(page.alias("html")).where(page.rlike("(?i)<(article|main)[ >]"))
    steps = 1 << 40
    share = min(1.0, 1.5 * sample_rows / max(1, labelled.count()))
    few = labelled.where(F.pmod(F.xxhash64("html"), F.lit(steps)) < int(share * steps)).distinct()
    return learn_tag_costs([r.html for r in few.orderBy(F.xxhash64("html"), "html").limit(sample_rows).collect()])


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The article's blocks, each on a line of its own; empty if the page has no text to keep.

    Of stretches with the same total the first to reach it wins.
    """
    events = _events(page or "")
    marked = any(tag in ARTICLE and not skipped for tag, _, skipped in events)
    best, best_span, total, start, depth = 0.0, (0, 0), 0.0, 0, 0
    for k, (tag, text, skipped) in enumerate(events):
        if skipped:
            continue
        if tag.lstrip("/") in ARTICLE:
            depth = max(0, depth + (-1 if tag[0] == "/" else 1))
        if tag:
            total -= LEAST_COST if depth or tag.lstrip("/") in ARTICLE else costs.get(tag.lstrip("/"), UNKNOWN_TAG)
        else:
            total += len(text.split()) if depth or not marked else -len(text.split())
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, best_span = total, (start, k + 1)
    blocks, block = [], []
    for tag, text, skipped in events[slice(*best_span)]:
        if tag.lstrip("/") in BLOCKS:
            blocks.append("".join(block))
            block = []
        elif tag in ("br", "/br"):
            block.append(" ")
        elif not skipped:
            block.append(html.unescape(text))
    blocks.append("".join(block))
    cleaned = (" ".join(b.split()) for b in blocks)
    return "\n".join(b for b in cleaned if b)


def extract_main_text(pages: DataFrame, costs: dict[str, float], id_cols: list[str], html_col: str = "html") -> DataFrame:
    """``id_cols``, ``text`` and ``n_chars`` (code points) of every page.

    The whole page is read. Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks. A null or textless page gives an empty text.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(p.as_py(), costs) for p in batch.column(0)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch([*batch.columns[1:], pa.array(texts, pa.string()), sizes], [*id_cols, "text", "n_chars"])

    schema = pages.select(*id_cols, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.select(F.col(html_col).alias("_html"), *id_cols).mapInArrow(extract, schema)
