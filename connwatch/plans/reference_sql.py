"""DuckDB statements that state what some jobs return, for checking the Spark jobs.

Each statement reads the input tables as views named after them
(``train_lines``, ``replay_lines``, ``topic_messages``, ``store_objects``) and
lives in ``sql/<job>.sql`` next to this module.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job whose result SQL can state exactly."""
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
