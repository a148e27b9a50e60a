"""SQL statements that state what some jobs return, for checking the jobs with another engine.

Each statement lives in a `.sql` file named after its job, beside the job's
operator code, and is written for DuckDB over views named like the stored
tables, using each job's default parameters.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent

# Jobs whose results are estimates; their SQL gives the exact figure to compare against.
ESTIMATED = {"approx_distinct_payers_by_month"}


def reference_sql(name: str) -> str | None:
    """The SQL stating job `name`'s result, or None when there is none."""
    for folder in ("operators", "sources", "plans"):
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def all_reference_sql(include_estimates: bool = False) -> dict[str, str]:
    """Every job name with reference SQL."""
    out = {}
    for folder in ("operators", "sources", "plans"):
        for path in sorted((_ROOT / folder).glob("*.sql")):
            if include_estimates or path.stem not in ESTIMATED:
                out[path.stem] = path.read_text()
    return out
