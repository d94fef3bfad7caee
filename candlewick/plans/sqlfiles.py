"""Reference SQL kept beside the jobs it describes, used by the tests as an oracle.

The files are DuckDB SQL over the landed tables registered as views under their names.
A marker ``-- include: NAME`` is replaced by the shared common table expressions of
``sql/_NAME.cte``: clean daily bars and their per-ticker series, one bar per minute, the
universe, the recursive averages (RSI, MACD) and the feature columns.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"-- include: (\w+)")


def reference_sql(name: str) -> str:
    """Text of ``plans/sql/<name>.sql`` with its includes spliced in."""
    text = (_HERE / f"{name}.sql").read_text()
    for _ in range(10):
        expanded = _INCLUDE.sub(lambda m: (_HERE / f"_{m.group(1)}.cte").read_text().strip() + "\n", text)
        if expanded == text:
            break
        text = expanded
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
