"""Display labels for dashboard figures.

All numbers go through ``format_number``, which rounds half to even on the
exact double and separates thousands with commas, like Python's ``{:,.2f}``.
A NULL value gives a NULL label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped_number(value: Column | str, decimals: int) -> Column:
    """``value`` with ``decimals`` places and commas between thousands."""
    return F.format_number(_col(value), decimals)


def plain_number(value: Column | str, decimals: int) -> Column:
    """``value`` with ``decimals`` places and no thousands separator."""
    return F.regexp_replace(F.format_number(_col(value), decimals), ",", "")


def format_scaled(value: Column | str, scale: float, decimals: int, suffix: str) -> Column:
    """``value / scale`` as ``1,234.57 B``-style text: receipts in billions, arrivals in millions."""
    return F.concat(grouped_number(_col(value) / F.lit(float(scale)), decimals), F.lit(suffix))


def format_billions(value: Column | str) -> Column:
    """Receipts as ``1,234.57 B``."""
    return format_scaled(value, 1e9, 2, " B")


def format_millions(value: Column | str) -> Column:
    """Arrivals as ``83 M``."""
    return format_scaled(value, 1e6, 0, " M")


def format_currency(value: Column | str) -> Column:
    """Spend per visitor as ``$ 1,234.50``."""
    return F.concat(F.lit("$ "), grouped_number(value, 2))


def format_percent(value: Column | str) -> Column:
    """A value that already is a percent as ``5.00%``, without thousands separators."""
    return F.concat(plain_number(value, 2), F.lit("%"))


def metric_label(metric: Column | str, value: Column | str) -> Column:
    """The board label of a reported metric: receipts, arrivals, spend or gdp_share."""
    m = _col(metric)
    return (
        F.when(m == "receipts", format_billions(value))
        .when(m == "arrivals", format_millions(value))
        .when(m == "spend", format_currency(value))
        .when(m == "gdp_share", format_percent(value))
    )


def receipts_card(receipts: Column | str, gdp_share: Column | str) -> Column:
    """``1,500 M$ (5.00% to GDP)``; the bracketed share is left out when it is NULL."""
    share = F.concat(F.lit(" ("), plain_number(gdp_share, 2), F.lit("% to GDP)"))
    head = F.concat(grouped_number(_col(receipts) / F.lit(1e6), 0), F.lit(" M$"))
    return F.concat(head, F.coalesce(share, F.lit("")))


def gdp_card(gdp: Column | str) -> Column:
    """Nominal GDP in billions: ``30 B$``."""
    return F.concat(grouped_number(_col(gdp) / F.lit(1e9), 0), F.lit(" B$"))


def arrivals_card(arrivals: Column | str) -> Column:
    """Arrivals as a whole number: ``2,000,000``."""
    return grouped_number(arrivals, 0)


def spend_card(spend: Column | str) -> Column:
    """Spend per visitor: ``750.00 $``."""
    return F.concat(grouped_number(spend, 2), F.lit(" $"))
