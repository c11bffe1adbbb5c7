"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the jobs.

Each ``<query>.sql`` beside the plan and stream modules reads the snapshot's tables as views under
their own names and returns what the job of the same name returns.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load_sql(folder: str) -> dict[str, str]:
    """Every ``<name>.sql`` in ``folder``, keyed by name."""
    out = {}
    for f in sorted(os.listdir(folder)):
        if f.endswith(".sql"):
            with open(os.path.join(folder, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out


ORACLE_SQL: dict[str, str] = load_sql(_HERE) | load_sql(os.path.join(os.path.dirname(_HERE), "streaming"))
