"""Whole jobs over a data folder.

Each job takes a session and a data folder holding the flow tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that save models,
reports or stream state write them under the shared work folder
(``flowlens.session.workspace``).
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Reference SQL ``<name>.sql`` kept beside the jobs.

    Each file computes, over views named as the tables, what the job of the
    same purpose returns, for jobs whose result plain SQL can state; tests
    run it on DuckDB and compare. Files are named for what they compute.
    """
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
