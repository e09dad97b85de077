"""Access to the lake's landed tables, stored as one Parquet dataset per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``); columns are pruned and filters pushed at scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
