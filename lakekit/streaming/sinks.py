"""Sinks for streaming results, all checkpointed so that a restart neither loses nor repeats work.

* ``start_append``: stateless results appended to Parquet through the file sink, whose commit log
  makes each micro-batch land exactly once.
* ``start_updates``: an aggregate's changed rows of each micro-batch, written to one folder per
  batch id (rewriting a replayed batch is idempotent); ``read_updates`` keeps the newest row per key.

Results that are read while the stream runs are in ``results``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakekit.operators import dedupe


def with_trigger(writer, available_now: bool, interval: str | None):
    """Run once over what is there, or every ``interval``, or without a pause."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Append a stateless stream's rows to files under ``path``."""
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def start_updates(df: DataFrame, path: str, checkpoint: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Write the rows an aggregate changed in each micro-batch to ``path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, available_now, interval).start()


def read_updates(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current result of an update-mode aggregate: per key, the row of the latest batch."""
    updates = spark.read.parquet(path)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    return dedupe.last_per_key(updates, keys, [F.col("batch_id")], keep=values)


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Process everything available, then stop the query; re-raise a failure of the stream."""
    if timeout_s is None:
        query.processAllAvailable()
    elif not query.awaitTermination(timeout_s):
        query.processAllAvailable()
    query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
