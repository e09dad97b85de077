"""File layout jobs over a lake root: the catalogue written partitioned by category and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakekit import schemas, session
from lakekit.sources import files
from lakekit.sources.tables import table

# The catalogue's schema as read back from a category-partitioned layout (category from folder names).
PARTITIONED_CATALOGUE = T.StructType([f for f in schemas.PRODUCTS.fields if f.name != "category"] + [T.StructField("category", T.StringType())])


def write_catalogue_partitioned(products: DataFrame, path: str, fmt: str) -> None:
    """Write the catalogue with one folder per category (NULL gets its own folder), replacing the target."""
    if fmt == "parquet":
        files.write_parquet(products, path, partition_by=["category"])
    elif fmt == "json":
        files.write_partitioned_json(products, path, ["category"])
    else:
        raise ValueError(f"unsupported format {fmt}")


def catalogue_round_trip(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """Write the catalogue partitioned by category into a new run folder and read it back."""
    session.use_utc(spark)
    path = session.run_folder(spark, f"catalogue-{fmt}")
    write_catalogue_partitioned(table(spark, root, "products"), path, fmt)
    back = files.read_partitioned(spark, path, fmt, PARTITIONED_CATALOGUE)
    return back.select(*schemas.PRODUCTS.fieldNames())


def partitioned_parquet_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue through a category-partitioned Parquet layout."""
    return catalogue_round_trip(spark, root, "parquet")


def partitioned_json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue through a category-partitioned JSON Lines layout."""
    return catalogue_round_trip(spark, root, "json")
