"""DuckDB SQL that states what some queries return, used to test them.

Each statement runs over the input tables registered as views under their
table names.  The SQL files live beside this module, one per query.
"""

from __future__ import annotations

import os

_HERE = os.path.join(os.path.dirname(__file__), "sql")


def _load() -> dict[str, str]:
    out = {}
    if os.path.isdir(_HERE):
        for f in sorted(os.listdir(_HERE)):
            if f.endswith(".sql"):
                with open(os.path.join(_HERE, f), encoding="utf-8") as fh:
                    out[f[:-4]] = fh.read()
    return out


ORACLE_SQL = _load()
