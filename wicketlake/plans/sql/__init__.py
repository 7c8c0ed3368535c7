"""DuckDB statements of what the jobs return, used to test them.

Each ``<name>.sql`` file states the result of the job of the same name over
views named after the raw tables.  ``cleaned_feeds.sql`` holds the shared
cleaning steps as common table expressions (``m`` cleaned matches, ``d``
cleaned balls, ``cur`` one current record per match); every statement is that
prefix followed by its own file.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "cleaned_feeds"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def result_statements() -> dict[str, str]:
    """``{job name: full DuckDB statement}`` for every job with a statement."""
    prelude = _read(PRELUDE).rstrip()
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and name != f"{PRELUDE}.sql":
            body = entry.read_text().strip()
            joiner = "\n" if body.startswith(",") else "\n"
            out[name[:-4]] = prelude + joiner + body
    return out
