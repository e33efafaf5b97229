"""Reference SQL for DuckDB, kept beside the operators as ``<query>.sql`` files.

Each file states what one query returns over the raw tables registered as
views under their own names; the tests run it in DuckDB and compare with the
Spark job. Parameters take their default values.
"""

from __future__ import annotations

from pathlib import Path

_DIRS = (Path(__file__).parent / "operators",)


def reference_sql() -> dict[str, str]:
    """Query name → DuckDB SQL text."""
    out = {}
    for d in _DIRS:
        for f in sorted(d.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
