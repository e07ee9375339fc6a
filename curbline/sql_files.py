"""Load the reference SQL queries that define each job's expected result.

The queries run on DuckDB against views named after the input tables. They are stored in the
``sql`` directory of the job's package and serve as an independent check of the Spark code.
"""

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def get_sql_file(job: Callable) -> Traversable:
    """Return the path of the SQL file for ``job``. Jobs without a fixed result have no such file."""
    package = job.__module__.rpartition(".")[0]
    return resources.files(package) / "sql" / f"{job.__name__}.sql"


def read_job_sql(job: Callable) -> str:
    """Read the reference SQL query for ``job``."""
    return get_sql_file(job).read_text(encoding="utf-8")
