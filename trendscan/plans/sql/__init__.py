"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``NAME.sql`` computes the result of the job of the same name over
tables registered as views under their own names (``stock_bars``,
``index_bars``, ``landing``), with default parameters. The test suite runs
the job on Spark and the SQL on DuckDB and compares them. A file may embed
another with an ``@@other@@`` token.
"""

from __future__ import annotations

import re
from importlib import resources

_TOKEN = re.compile(r"@@([a-z_0-9]+)@@")


def names() -> list[str]:
    """Job names with reference SQL; files starting with ``_`` are shared
    parts embedded by others."""
    files = resources.files(__package__).iterdir()
    return sorted(p.name[:-4] for p in files if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """The SQL text of ``name`` with embedded files expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _TOKEN.sub(lambda m: load(m.group(1)), text)


def oracle_queries() -> dict[str, str]:
    """Every job with reference SQL, by job name."""
    return {name: load(name) for name in names()}
