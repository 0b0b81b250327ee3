"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test the Spark plans.

Each statement lives in ``sql/<job name>.sql`` beside this module and reads the landing tables as
views named after them (``patient_feed``, ``claim_feed``, ...). Shared building blocks (the bronze and
silver layers written as SQL) are in ``sql/_<block>.sql`` files and are prepended as common table
expressions where a statement names them.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_INCLUDE = re.compile(r"^--\s*include:\s*(\S+)\s*$", re.MULTILINE)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
        return f.read()


def _expand(text: str, seen: set[str] | None = None) -> str:
    """Replace ``-- include: _block.sql`` lines with the block's text, each block once per statement.

    Blocks may include other blocks; a block already included earlier expands to nothing.
    """
    seen = set() if seen is None else seen

    def one(match: re.Match) -> str:
        name = match.group(1)
        if name in seen:
            return ""
        seen.add(name)
        return _expand(_read(name), seen)

    return _INCLUDE.sub(one, text)


def load_oracles() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(SQL_DIR)):
        if fn.endswith(".sql") and not fn.startswith("_"):
            out[fn[:-4]] = _expand(_read(fn))
    return out


ORACLE_SQL = load_oracles()
