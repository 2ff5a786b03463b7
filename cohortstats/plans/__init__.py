"""Named analyses of the student tables.

Each analysis takes a SparkSession and the directory containing the tables, and returns a DataFrame.
Analyses that run a job pass it a new directory in shared storage and return the job's output.
Analyses expressible in plain SQL have an equivalent in ``sql/<name>.sql``; tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Analysis = Callable[[SparkSession, str], DataFrame]

# In dependency order: each view may reference the views listed before it.
SHARED_VIEWS = (
    "export_fields",
    "export_records",
    "upload_fields",
    "unique_records",
    "corrected_records",
    "table_cells",
)


def discover_analyses() -> dict[str, Analysis]:
    """Return all analyses (the public functions of this package's modules), keyed by name."""
    analyses = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                analyses[name] = function
    return analyses


def load_equivalent_sql() -> dict[str, str]:
    """Load equivalent DuckDB queries by analysis name. They expect views named after the tables."""
    return {
        file.name.removesuffix(".sql"): with_shared_views(
            file.read_text(encoding="utf-8")
        )
        for file in resources.files(__name__).joinpath("sql").iterdir()
        if file.is_file()
    }


def with_shared_views(sql: str) -> str:
    """Make a query self-contained by inlining the views it uses from ``sql/views`` as CTEs."""
    for view in reversed(SHARED_VIEWS):
        if view in sql:
            file = resources.files(__name__).joinpath("sql", "views", f"{view}.sql")
            sql = f"WITH {view} AS (\n{file.read_text(encoding='utf-8')})\nSELECT * FROM (\n{sql})"
    return sql
