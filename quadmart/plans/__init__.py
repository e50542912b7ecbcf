"""Batch jobs. Each job takes a SparkSession and a source and returns a DataFrame.

A ``.sql`` file next to a job holds an equivalent reference query in plain DuckDB SQL, without the
optimizations needed at scale. The tests compare the two results. A ``-- include <name>`` line
expands to the SQL of another job.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def load_job_sql(job: Callable, name: str | None = None) -> str | None:
    """Load ``<name>.sql`` from the job's package and expand its includes.

    ``name`` defaults to the job's name. Returns None if the file does not exist.
    """
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{name or job.__name__}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"(?m)^-- include (\w+)$", lambda match: load_job_sql(job, match[1]), sql
    )
