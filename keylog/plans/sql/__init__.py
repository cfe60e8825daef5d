"""Expected-result SQL (DuckDB dialect) stating what each batch query returns.

Each file is named after the query it describes and reads the landed topics as views named
after them (``txn_log``, ``text_lines``, ``color_votes``, ``profile_changes``, ``purchases``).
The test suite runs these statements with DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """All expected-result statements, keyed by query name."""
    files = resources.files(__name__)
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in files.iterdir() if f.name.endswith(".sql")}
