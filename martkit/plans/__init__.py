"""Retail jobs composed from operators and sources, with one package per domain.

A job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that write
tables also take an output location, which defaults to a new directory under `spark.checkpoint.dir`.

If a job's result with default parameters can be expressed in plain SQL, `<job>.sql` is stored next
to the job. It is written for DuckDB and serves as a concise specification; tests compare the two.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the reference SQL for `job`, or None if the job's result is approximate."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
