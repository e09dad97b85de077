"""Reference SQL for the jobs, one file per job named after what it computes.

The text is plain SQL over the lake's tables as named views (``purchases``, ``shoppers``,
``products``, ``order_log``, ``change_feed``); the test suite runs it in DuckDB and compares the
answers with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
