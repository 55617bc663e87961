"""Period labels of the statistics source, such as ``YR2005``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_period(label: Column | str) -> Column:
    """Integer year of a period label, or NULL when the label does not read.

    Every ``YR`` is removed (case matters) and the rest read as an optionally
    signed decimal integer, ignoring surrounding white space: ``YR2005``,
    ``YR2005 `` and ``2005`` give 2005, ``YR-2005`` gives -2005, while
    ``yr2005``, ``Y2005`` or ``YR20.5`` give NULL. This is a plain string
    replacement and a checked cast, with no regular expression per row.
    """
    c = F.col(label) if isinstance(label, str) else label
    return F.replace(c, F.lit("YR"), F.lit("")).try_cast("int")


def year_in_range(year: Column | str, first: int, last: int) -> Column:
    """True when the parsed year lies in the inclusive range."""
    y = F.col(year) if isinstance(year, str) else year
    return y.between(F.lit(first), F.lit(last))
