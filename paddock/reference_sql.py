"""Reference SQL of the jobs, for tests.

Each ``<job>.sql`` file beside the code of a job states, in DuckDB SQL over
the landed tables registered as views by name, what that job returns. Tests
compare the job's output with it.

Files whose names start with ``_`` are shared fragments of a WITH chain; a
line ``-- @include <fragment>`` is replaced by that fragment's text.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


@lru_cache(maxsize=None)
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _PACKAGE.rglob("*.sql")}


def _expand(text: str, seen: tuple[str, ...] = ()) -> str:
    out = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- @include "):
            name = stripped.split()[-1]
            if name in seen:
                raise ValueError(f"include cycle through {name}")
            out.append(_expand(_index()[name].read_text(encoding="utf-8"), (*seen, name)))
        else:
            out.append(line)
    return "\n".join(out)


def expand(text: str) -> str:
    """Expand ``-- @include`` lines of SQL text with the library's fragments."""
    return _expand(text)


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name`` with fragments expanded, or None."""
    path = _index().get(name)
    return _expand(path.read_text(encoding="utf-8")) if path and not name.startswith("_") else None


def available() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(n for n in _index() if not n.startswith("_"))
