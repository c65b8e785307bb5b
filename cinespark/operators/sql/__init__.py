"""Reference SQL (DuckDB dialect) that states what queries return, for testing them.

Each ``<name>.sql`` file is one query over the input tables registered as views under
their names (``movies_raw``, ``ratings_raw``, ``rating_updates``, ``rating_requests``).
Shared steps (the typed and clean catalog, documents, weights, current ratings) are
files too; :func:`reference_sql` prepends the ones a query uses as common table
expressions.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared steps, each after the steps it uses.
_SHARED = [
    "typed_movies", "clean_movies", "rank_movies", "documents", "doc_pairs",
    "latest_ratings", "movie_rating_stats", "deviations",
]


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", text) is not None


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """Self-contained SQL for query ``name``, with the shared steps it needs."""
    body = _text(name)
    needed: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for shared in _SHARED:
            if shared != name and shared not in needed and _uses(text, shared):
                needed.add(shared)
                pending.append(_text(shared))
    if not needed:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_text(s)}\n)" for s in _SHARED if s in needed)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
