"""DuckDB SQL that states what each job returns, for checking the Spark jobs.

Each ``<job>.sql`` file is one query over tables registered under their own
names (``sightings``, ``stores``, ...). ``{{visits}}`` opens a ``WITH`` list
with the parsed sightings, their visits and the listed stores (``visits.sql``);
``{{requests}}`` adds the valid campaign requests (``campaign_requests_ok.sql``).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Shared openings spliced into other statements, not statements of their own.
_PARTS = {"visits": "{{visits}}", "campaign_requests_ok": "{{requests}}"}


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PARTS)


def load(name: str) -> str:
    """The SQL of job ``name`` with the shared openings filled in."""
    return filled((_HERE / f"{name}.sql").read_text())


def filled(text: str) -> str:
    """``text`` with the shared openings in place of their marks."""
    for part, marker in _PARTS.items():
        text = text.replace(marker, (_HERE / f"{part}.sql").read_text())
    return text
