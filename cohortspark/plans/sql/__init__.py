"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``<job>.sql`` file computes the same rows as the job of that name over
views named after the tables (``diagnosis``, ``index_all``, ...).  Shared
common table expressions live in ``_<name>.sql`` files and are spliced in
where a query says ``@name@``.  Tests run both and compare.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"@([a-z_]+)@")


def _files() -> dict[str, str]:
    return {
        entry.name[:-4]: entry.read_text()
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def reference_sql() -> dict[str, str]:
    """Job name -> complete SQL text, for every query file in this package."""
    files = _files()
    parts = {name[1:]: text.strip() for name, text in files.items() if name.startswith("_")}

    def expand(text: str) -> str:
        return _INCLUDE.sub(lambda m: parts[m.group(1)], text)

    return {name: expand(text) for name, text in sorted(files.items()) if not name.startswith("_")}
