"""Reference SQL for the plans, used to test them on an independent engine.

A reference file is ``<name>.sql`` in the ``plans`` or ``streaming`` folder.
It may use the tokens ``${AS_OF}``, ``${TS_NOW}``, ``${TS_MIN}`` and
``${TS_WOW}`` (the evaluation time and its window cutoffs in epoch ms) and
``{{other}}``, which is replaced by the parenthesised text of ``other.sql`` so
that one statement can build on another.
"""

from __future__ import annotations

import re
from pathlib import Path

from tallyhawk.functions.windows import Period

_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_names() -> list[str]:
    """Names of all reference SQL files."""
    return sorted({p.stem for folder in _FOLDERS for p in folder.glob("*.sql")})


def _text(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text().strip().rstrip(";")
    raise KeyError(name)


def reference_sql(name: str, as_of: int) -> str:
    """The reference statement ``name`` for evaluation time ``as_of``."""
    def expand(text: str, depth: int = 0) -> str:
        if depth > 10:
            raise ValueError("reference SQL includes nest too deeply")
        return _INCLUDE.sub(lambda m: "(" + expand(_text(m.group(1)), depth + 1) + ")", text)

    period = Period(as_of)
    sql = expand(_text(name))
    for token, value in (("${AS_OF}", period.as_of), ("${TS_NOW}", period.ts_now),
                         ("${TS_MIN}", period.ts_min), ("${TS_WOW}", period.ts_wow)):
        sql = sql.replace(token, str(value))
    return sql
