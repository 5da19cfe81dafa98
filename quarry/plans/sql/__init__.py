"""DuckDB reference SQL for jobs whose result plain SQL can state.

Each file computes exactly what the job of the same name returns, over the
input tables registered as views under their own names. Tests run both and
compare the results.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
