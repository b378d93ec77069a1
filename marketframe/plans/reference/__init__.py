"""Reference SQL for some reports, written for DuckDB over the landed tables.

Each ``<report>.sql`` states what the report of the same name returns, as an
independent check of the Spark plan: the tables are visible as views named
after them (``bar_landings``, ``trading_calendar``, ...).
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name.removesuffix(".sql") for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
