"""DuckDB statements of what some ready-made runs return, keyed by run name.

Each statement lives in ``sql/<run name>.sql`` beside this module. It reads the
input tables registered as views under their own names (``motor_policies``,
``name_pool``, ``policy_csv_lines``) and returns the rows the run of the same
name returns, as a multiset, with the run clock at its reporting default.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("cleanstar.plans").joinpath("sql")
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }


ORACLE_SQL: dict[str, str] = _load()
