"""File sources and sinks: CSV, JSON Lines, text and Parquet, flat or partitioned by a column.

Readers take a declared schema whenever the input is known, so no inference pass runs over the data.
Writers replace the whole target (static overwrite), as the lake's layers are rebuilt on each run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Text survives a round trip: padding is kept and quotes are doubled.
CSV_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def _may_hold_line_breaks(schema: T.StructType | str | None) -> bool:
    """Whether some column is text, or could be."""
    return not isinstance(schema, T.StructType) or any(isinstance(f.dataType, T.StringType) for f in schema.fields)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True, line_breaks: bool | None = None) -> DataFrame:
    """Read CSV with a header line. An empty field is NULL. Without a schema every column stays text.

    With ``line_breaks`` a quoted field may hold line breaks, and each file is read by one task; without, large
    files are split over many. By default that depends on whether the schema has a text column.
    """
    if line_breaks is None:
        line_breaks = _may_hold_line_breaks(schema)
    reader = spark.read.options(**CSV_TEXT, multiLine=line_breaks).option("header", header).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header line, replacing the target; NULL becomes an empty field."""
    df.write.mode("overwrite").options(**CSV_TEXT).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def read_positional_csv(spark: SparkSession, path: str, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Read headered CSV without type inference and keep the fields at the given 1-based positions as text."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = raw.columns
    return raw.select([F.col(f"`{cols[p - 1]}`").alias(n) for p, n in zip(positions, names)])


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines, one object per line, with a declared schema when one is given."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write JSON Lines, replacing the target. Timestamps keep their milliseconds and zone offset."""
    (
        df.write.mode("overwrite")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .option("ignoreNullFields", True)
        .json(path)
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one ``value`` row per line, keeping spaces, tabs and empty lines."""
    return spark.read.text(path)


def write_text(df: DataFrame, path: str, partition_by: Sequence[str] = (), max_records_per_file: int = 0) -> None:
    """Write a single string column as text lines, replacing the target, optionally one folder per key."""
    writer = df.write.mode("overwrite")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder tree of log files as lines, with the file each line came from and when it arrived.

    ``source_file`` is the file's path relative to ``path`` and ``arrived_at`` its modification time,
    both taken from the file metadata Spark keeps for every scanned file.
    """
    base = path.rstrip("/") + "/"
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    full = F.col("_metadata.file_path")
    return lines.select(
        "value",
        F.substring_index(full, base, -1).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset, discovering partition columns from ``key=value`` folder names."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, replacing the whole target; with ``partition_by`` one folder per key value."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned_json(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write JSON Lines with one folder per key value, replacing the whole target."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .partitionBy(*partition_by)
        .json(path)
    )


def read_partitioned(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned dataset back; partition columns come from the folder names.

    A declared ``schema`` may name the partition columns too (for example ``category string``), so
    that folder values that look like numbers or dates keep the declared type.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def sql_on_files(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL that names files directly, e.g. ``SELECT ... FROM parquet.`/lake/t.parquet` ``; no catalog."""
    return spark.sql(sql)


def sql_on_views(spark: SparkSession, views: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register DataFrames as session views under the given names, then run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
