"""Streaming jobs over application log files that keep arriving in a folder.

The folder is an unbounded table of lines: each new file's lines are appended once, files are
tracked by name in the checkpoint, and a file rewritten under a name already read is not read
again. Parsing is the batch parser, so both paths give the same fields. The static side of the
enrichment is evaluated again for each micro-batch; ``freeze_lookup`` writes it once so that each
batch only scans it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.plans import logs

# Default length of the tumbling windows.
WINDOW = "1 minute"
# A hundred years: file streams read files of any age.
MAX_FILE_AGE = "36500d"


def log_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """New files in ``path`` as a stream of ``value`` lines. The folder must already exist.

    ``max_files_per_trigger`` bounds each micro-batch. Spark skips a new file whose modification
    time is older than the newest file seen by more than ``max_file_age``; the default skips none,
    however late a shipper is. The stream's list of seen files then keeps every name, so move
    processed files to an archive folder from time to time.
    """
    reader = spark.readStream.format("text").option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def parsed_log_stream(lines: DataFrame) -> DataFrame:
    """Streamed lines parsed into ts, level, order_id, event and message; stateless."""
    return logs.parse_order_log(lines, keep=())


def freeze_lookup(spark: SparkSession, lookup: DataFrame, folder: str) -> DataFrame:
    """Write the static side once, as a table in a new folder under ``folder``, and return it read back.

    A stream-static join re-evaluates its static side for every micro-batch; freezing it turns that
    into a plain scan instead of re-running the deduplication and joins that built it. The table is bucketed
    and sorted by ``order_id``, so that only the new lines move to join it. Every start of a stream freezes
    it anew, so a restart knows the orders created meanwhile.
    """
    name, buckets = uuid.uuid4().hex[:12], int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = lookup.repartition(buckets, "order_id")
    dealt.write.bucketBy(buckets, "order_id").sortBy("order_id").option("path", f"{folder}/{name}").saveAsTable(f"lookup_{name}")
    return spark.table(f"lookup_{name}")


def enrich_with_lookup(parsed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join each streamed line to a static per-order lookup; unknown orders keep NULL attributes.

    A stream-static join holds no state: each micro-batch is joined to the lookup as it is then.
    The planner broadcasts the lookup when its estimated size is under the broadcast threshold and
    otherwise shuffles the lines to the lookup's buckets.
    """
    return parsed.join(lookup, "order_id", "left")


def category_counts(enriched: DataFrame, by: str = "category") -> DataFrame:
    """Running event and error counts per category; NULL is a group of its own."""
    return enriched.groupBy(by).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("level") == "ERROR").alias("error_count"),
    )


def windowed_lines(enriched: DataFrame, time_col: str = "ts", by: str = "category", length: str = WINDOW) -> DataFrame:
    """Each line as a count ``n`` of one in its tumbling window of ``time_col``; lines without a time are left out."""
    timed = enriched.where(F.col(time_col).isNotNull()).select(F.window(time_col, length).alias("w"), by)
    return timed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), by, F.lit(1).cast("long").alias("n"))


def merge_window_counts(counts: DataFrame) -> DataFrame:
    """Counts of the same window and group added up."""
    return counts.groupBy([c for c in counts.columns if c != "n"]).agg(F.sum("n").alias("n"))


def stamp_arrival(df: DataFrame, name: str = "processed_at") -> DataFrame:
    """Stamp each row with the clock time of the micro-batch that processes it."""
    return df.withColumn(name, F.current_timestamp())
