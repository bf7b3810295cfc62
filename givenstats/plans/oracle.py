"""Reference SQL for jobs whose result SQL can state.

Each ``<job>.sql`` beside this module is DuckDB SQL over the tables registered
as views under their names. Three placeholders are filled in on loading:
``{{STATES}}`` and ``{{STATES_S}}`` stand for the 51-row state dimension as a
``VALUES`` list (aliased ``states`` and ``s``), and ``{{CLASSIFIED}}`` for the
common table expressions of ``classified_lines.sqlpart``, which parse, check
and build from the feed lines. The test suite compares each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

from givenstats.states import states_values_sql

_HERE = Path(__file__).parent


def expand(text: str) -> str:
    """Fills the placeholders of a reference SQL text."""
    text = text.replace("{{CLASSIFIED}}", (_HERE / "classified_lines.sqlpart").read_text().strip())
    text = text.replace("{{STATES_S}}", states_values_sql("s"))
    return text.replace("{{STATES}}", states_values_sql("states"))


def oracle_sql(name: str, folder: Path = _HERE) -> str:
    """The SQL of one job, with the placeholders filled in."""
    return expand((folder / f"{name}.sql").read_text())


def oracle_queries(folder: Path = _HERE) -> dict[str, str]:
    """SQL for every job that has a ``.sql`` file in ``folder``."""
    return {p.stem: oracle_sql(p.stem, folder) for p in sorted(folder.glob("*.sql"))}
