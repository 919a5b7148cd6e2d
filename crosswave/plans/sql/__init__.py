"""DuckDB SQL that states what some jobs return, over the survey tables as views.

Each ``NAME.sql`` file here computes the table of the job ``NAME`` independently
of Spark; the tests compare the two. ``harmonized_left_right.sql`` and
``harmonized_trust.sql`` hold shared common table expressions that the other files
include with a ``-- include: NAME`` line.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _expand(text: str) -> str:
    """Replace include lines by the named fragments (each a list of CTEs ending in a comma)."""
    return _INCLUDE.sub(lambda m: _expand(_read(m.group(1))).strip(), text)


def reference_sql() -> dict[str, str]:
    """Job name to self-contained DuckDB SQL."""
    out = {}
    for fname in sorted(os.listdir(_HERE)):
        if fname.endswith(".sql") and not fname.startswith("_"):
            out[fname[:-4]] = _expand(_read(fname[:-4]))
    return out
