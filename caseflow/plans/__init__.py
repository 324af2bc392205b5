"""End-to-end jobs: one function per report, export or dataset.

Each job takes DataFrames (or a :class:`caseflow.sources.tables.Tables`) and
returns a lazy DataFrame; jobs that store snapshots or files say so.
Reference SQL for a job, where the result can be stated in SQL, sits in a
``.sql`` file of the same name beside the job's module and is read with
:func:`reference_sql`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL (DuckDB dialect) stated for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all jobs that ship reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
