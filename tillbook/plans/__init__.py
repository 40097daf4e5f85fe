"""Ready-to-run queries that take a SparkSession and a folder of tables and return a DataFrame.

The folder is either a warehouse or a directory of `<table>.parquet` files, and is never modified.
Queries that run a job use a scratch copy and return the job's output, so they also serve as dry
runs. Where a query can be expressed in SQL, `sql/<query>.sql` provides a simple reference
implementation in DuckDB's dialect, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"


def discover_queries() -> dict[str, Callable]:
    """Return the public functions defined in this package's modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_sql_statements() -> dict[str, str]:
    """Load reference SQL keyed by query name, expanding `{name}` from `sql/shared/name.sql`."""
    return {
        path.name.removesuffix(".sql"): _expand_includes(
            path.read_text(encoding="utf-8")
        )
        for path in sorted(_SQL_DIR.iterdir(), key=lambda path: path.name)
        if path.name.endswith(".sql")
    }


def _expand_includes(sql: str) -> str:
    def load_include(match: re.Match) -> str:
        return f"({_expand_includes((_SQL_DIR / 'shared' / f'{match[1]}.sql').read_text(encoding='utf-8'))})"

    return re.sub(r"\{([a-z_]+)\}", load_include, sql)
