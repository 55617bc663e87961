"""DataFrame operators, each ``DataFrame -> DataFrame``.

``reshape`` (unpivot, pivot, renames), ``impute`` (ratio fills), ``enrich``
(dimension join, reporting filter), ``metrics`` (derived ratios), ``select``
(selections, report extract), ``summary`` (per-selection totals),
``trend`` (lags, growth), ``ranking`` (top-k, global positions),
``vintages`` (observation log), ``narrative`` (requests and generation).
"""
