"""Reference SQL of the jobs, for checking them against another engine.

Each ``sql/<job>.sql`` beside the job's module (``wayfarer.plans`` for batch
jobs, ``wayfarer.streaming`` for streaming ones) states in plain SQL what the
job of that name returns, over views named after the landed tables. Tests
run it on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("wayfarer.plans", "wayfarer.streaming")


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL text."""
    found = {}
    for package in _PACKAGES:
        folder = resources.files(package) / "sql"
        for f in folder.iterdir():
            if f.name.endswith(".sql"):
                found[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return found
