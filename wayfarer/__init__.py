"""wayfarer: Spark-native analytics for economy x year indicator panels.

The library builds a tidy panel (one row per economy and year) from wide
indicator extracts or from a long, versioned observation log, fills gaps in
the tourism series from each other, derives null-safe ratios, attaches the
economy dimension and produces the reporting tables of a tourism dashboard:
KPI cards, trends, growth, rankings and narrative prompts, for every
selection at once.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark's own expressions, so Catalyst can prune, push down
and fuse the whole chain.
"""

__version__ = "0.1.0"
