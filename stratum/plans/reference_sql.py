"""Reference SQL (DuckDB dialect) stating what several datasets return.

Each ``<dataset>.sql`` file under ``sql/`` is a query body over the input
tables registered under their own names; ``_common.sql`` holds the shared
views (bronze rows with their refresh run, silver typing, the current lookup,
the collapsed change log).  Tests run these with DuckDB and compare them with
the Spark results.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))


# Datasets whose SQL also needs the per-run change-log views of ``_change_runs.sql``.
_NEEDS_CHANGE_RUNS = {"cdc_apply_by_run", "refresh_by_run"}


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def reference_sql(dataset: str) -> str:
    """The complete SQL statement for ``dataset``: shared views, then its body.

    A body that starts with a comma adds views of its own to the shared ones.
    """
    parts = [_read("_common.sql")]
    if dataset in _NEEDS_CHANGE_RUNS:
        parts.append(_read("_change_runs.sql"))
    parts.append(_read(f"{dataset}.sql"))
    return "\n".join(parts)
