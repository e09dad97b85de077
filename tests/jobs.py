"""The library's jobs over a lake root, by name."""

from __future__ import annotations

from lakekit import cli
from lakekit.plans import shop_jobs


def library_jobs() -> dict:
    jobs = cli.jobs()
    jobs["shop_sales_report"] = shop_jobs.sales_by_region
    return jobs
