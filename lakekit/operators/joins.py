"""Join strategies for a large fact table against a dimension.

By default joins are left to the optimizer: with adaptive execution on, Spark measures each side
after its shuffle stage and switches to a broadcast hash join only when the measured side is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, and splits skewed partitions of the large side.
The two functions below force a strategy for one join only, leaving session settings alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that broadcast_join will copy to every executor.
DEFAULT_BROADCAST_MAX_BYTES = 256 << 20


def sort_merge_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Shuffle both sides on the key and merge sorted runs; scales with any size of either side."""
    return left.join(right.hint("merge"), on, how)


def broadcast_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner", max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Copy ``right`` to every executor and join without shuffling ``left``.

    The side's size is measured first, as JSON text, which is more than it takes in memory for most
    rows. A side over ``max_bytes`` raises an error: the caller chooses another join.
    """
    size = right.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the side to broadcast takes {size} bytes, over the limit of {max_bytes}; use sort_merge_join")
    return left.join(F.broadcast(right), on, how)


def left_join_on(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join on differently named keys, keeping only the left key."""
    return left.join(right, left[left_key] == right[right_key], "left").drop(right[right_key])
