"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the source tables registered as views under
their own names and returns the same rows as the Spark query of that name.
Files starting with ``_`` hold shared common-table expressions; a query
file pulls one in with an ``@name@`` token.  The tests run both engines and
compare; the SQL states the result, not the way the library computes it.
"""

from __future__ import annotations

import re
from importlib import resources

_TOKEN = re.compile(r"@([a-z_]+)@")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    files = resources.files(__package__).iterdir()
    return sorted(p.name[:-4] for p in files if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    """Query text with its shared fragments expanded."""
    return _TOKEN.sub(lambda m: _read(f"_{m.group(1)}").strip(), _read(name))


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
