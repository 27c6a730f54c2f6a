"""Reference SQL that defines each job's expected output, for documentation and testing.

Queries use the DuckDB dialect and live in the ``sql`` directory next to each job's module. A file
named after the job defines its full result. If the result has generated ids or free-format text,
a ``.partial.sql`` file defines the remaining columns.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent

# A placeholder like {marts/store_avg_check} inlines marts/sql/store_avg_check.sql as a subquery.
_INCLUDE_PATTERN = re.compile(r"\{([a-z]+)/(\w+)\}")


def expected_sql(job: Callable, partial: bool = False) -> str | None:
    """Return the job's full or partial reference query, or None if that file does not exist."""
    suffix = ".partial.sql" if partial else ".sql"
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}{suffix}"
    return _load_sql(path) if path.exists() else None


def _load_sql(path: Path) -> str:
    def expand_include(match: re.Match) -> str:
        package, name = match.groups()
        return "(\n" + _load_sql(_PACKAGE_DIR / package / "sql" / f"{name}.sql") + ")"

    return _INCLUDE_PATTERN.sub(expand_include, path.read_text(encoding="utf-8"))
