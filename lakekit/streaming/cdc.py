"""Streaming jobs over the database change topics.

Topics are named ``<prefix>.<schema>.<table>``. Records carry schemaless JSON values; the value of
the record that follows a delete is NULL (a tombstone for log compaction) and is not landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakekit import schemas
from lakekit.plans import cdc
from lakekit.streaming.logs import MAX_FILE_AGE

# Landing rotates files after this interval even when fewer records arrived.
LANDING_INTERVAL = "60 seconds"


def topics(tables: Sequence[str], prefix: str = cdc.TOPIC_PREFIX, schema: str = cdc.TOPIC_SCHEMA) -> list[str]:
    """Topic names of the listed tables."""
    return [cdc.topic_name(t, prefix, schema) for t in tables]


def kafka_change_stream(spark: SparkSession, options: dict, tables: Sequence[str], prefix: str = cdc.TOPIC_PREFIX, schema: str = cdc.TOPIC_SCHEMA) -> DataFrame:
    """Change records of the listed tables from a Kafka cluster (``kafka.bootstrap.servers`` etc. in
    ``options``), as topic, partition, offset, key, value and timestamp."""
    raw = (
        spark.readStream.format("kafka")
        .options(**options)
        .option("subscribe", ",".join(topics(tables, prefix, schema)))
        .load()
    )
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def file_change_stream(spark: SparkSession, path: str, tables: Sequence[str], fmt: str = "parquet", prefix: str = cdc.TOPIC_PREFIX, schema: str = cdc.TOPIC_SCHEMA) -> DataFrame:
    """Change records of the listed tables from files of broker records arriving in ``path``
    (same columns as the Kafka source)."""
    raw = spark.readStream.schema(schemas.CHANGE_RECORDS).format(fmt).option("maxFileAge", MAX_FILE_AGE).load(path)
    return raw.where(F.col("topic").isin(*topics(tables, prefix, schema)))


def start_landing(
    records: DataFrame,
    raw_path: str,
    checkpoint: str,
    max_records_per_file: int = cdc.RAW_MAX_RECORDS_PER_FILE,
    interval: str = LANDING_INTERVAL,
    available_now: bool = False,
) -> StreamingQuery:
    """Land every non-tombstone record's JSON text unchanged under ``topic=<t>/partition=<p>/``.

    A new file starts every ``max_records_per_file`` records and at every trigger (``interval``).
    The file sink's commit log in ``checkpoint`` makes a restart land nothing twice.
    """
    writer = (
        cdc.landable(records)
        .writeStream.format("text")
        .outputMode("append")
        .partitionBy("topic", "partition")
        .option("maxRecordsPerFile", max_records_per_file)
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
