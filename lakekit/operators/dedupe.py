"""Keeping one row per key.

``first_per_key`` and ``last_per_key`` reduce each key to one row with a struct min/max aggregate
instead of a ranking window: the aggregate runs partially on every map task before the shuffle, so a
key that holds a third of all rows still sends one row per task across the network, and the final
step sees one small row per task rather than the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], pick, keep: Sequence[str] | None) -> DataFrame:
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order_cols)]
    packed = F.struct(*order_fields, *[F.col(f"`{c}`").alias(c) for c in keep])
    best = df.groupBy(*keys).agg(pick(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best").getField(c).alias(c) for c in keep])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], keep: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the one that sorts first by ``order_by`` (ascending, NULLs first).

    List enough ordering columns to make the order total; the later ones break ties.
    """
    return _pick_per_key(df, keys, order_by, F.min, keep)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], keep: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the one that sorts last by ``order_by`` (the newest, for times)."""
    return _pick_per_key(df, keys, order_by, F.max, keep)


def drop_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key when rows sharing a key are copies of each other (which one survives is moot).

    Planned as a hash aggregate with a partial step before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Keys that occur in more than one row, with how many rows they have."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
