"""DuckDB reference queries that the tests use to verify the output of the feed-based jobs.

Each query is stored next to its job's module as ``<job>.sql`` and may use the common table expressions
in ``tables/feed_tables.sql``. The archive tables must be registered as views with the same names.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def job_statements() -> dict[str, str]:
    """Return the reference queries by job name, with the shared CTEs prepended."""
    shared_ctes = (_PACKAGE_DIR / "tables" / "feed_tables.sql").read_text("utf-8")
    sql_files = sorted(
        [*_PACKAGE_DIR.glob("plans/*.sql"), *_PACKAGE_DIR.glob("streaming/*.sql")]
    )
    return {
        file.stem: f"{shared_ctes}SELECT * FROM (\n{file.read_text('utf-8')})"
        for file in sql_files
    }
