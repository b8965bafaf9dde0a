"""Look up predefined queries and their SQL equivalents by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "collection",
    "archive",
    "dashboard",
    "statistics",
    "identities",
    "models",
    "streams",
)


def get_subject_queries(subject: str) -> dict[str, Query]:
    """Return a subject's queries by name, in definition order."""
    module = import_module(f"{__package__}.{subject}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all subjects by name."""
    return {
        name: query
        for subject in SUBJECTS
        for name, query in get_subject_queries(subject).items()
    }


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a query has a SQL equivalent."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load a query's SQL as a single DuckDB statement over the input tables.

    In a SQL file, ``${other}`` expands to the contents of ``other.sql``, and ``${other argument}``
    also substitutes ``argument`` for ``$1`` in the included text.
    """

    def expand_include(match: re.Match) -> str:
        return load_sql(match[1]).replace("$1", match[2].strip())

    return re.sub(
        r"\$\{(\w+)([^{}]*)\}",
        expand_include,
        _find_sql_files()[name].read_text(encoding="utf-8"),
    )
