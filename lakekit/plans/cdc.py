"""Change-data-capture lake: from change records on a topic to one clean row per key.

Layers, each a folder under the lake root:
  raw/         every change record's JSON text, unchanged, one folder per topic and broker partition
  staging/T    the change envelopes of table T as Parquet, every field kept, fully reloaded each run
  processing/T the current snapshot of table T (one row per key), cleaned
  history/T    the changes behind a dimension with history, one folder per load
and the warehouse, a relational table replaced whole on each load.

Ordering of changes: by capture time ``ts_ms``, ties broken by the commit position ``source.lsn``
(unique per change, larger for a later commit). A redelivered record is an identical copy, so it can
never change which image wins.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit import schemas
from lakekit.functions import dates, text
from lakekit.operators import dedupe
from lakekit.operators.components import connected_components
from lakekit.session import shared_root
from lakekit.sources import files

# Topics of the shop database's change feed are named <prefix>.<schema>.<table>.
TOPIC_PREFIX = "shopdb"
TOPIC_SCHEMA = "public"

# Raw layer files are rotated after this many records, as the landing connector does.
RAW_MAX_RECORDS_PER_FILE = 500


def topic_name(table: str, prefix: str = TOPIC_PREFIX, schema: str = TOPIC_SCHEMA) -> str:
    """The change topic of a database table."""
    return f"{prefix}.{schema}.{table}"


@dataclass(frozen=True)
class TableSpec:
    """What the lake needs to know about one captured table."""

    name: str
    row_schema: T.StructType
    row_fields: tuple[str, ...]
    key_name: str
    clean: bool

    @property
    def topic(self) -> str:
        return topic_name(self.name)


CUSTOMERS = TableSpec("customers", schemas.CUSTOMER_ROW, ("first_name", "last_name", "email"), "customer_id", True)
PRODUCTS = TableSpec("products", schemas.PRODUCT_ROW, ("name", "weight"), "product_id", False)


@dataclass(frozen=True)
class LakeLayout:
    """Folder layout of the lake under one root URI (any Hadoop file system)."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root.rstrip('/')}/raw"

    def raw_topic(self, topic: str) -> str:
        return f"{self.raw}/topic={topic}"

    def staging(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/staging/{table}"

    def processing(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/processing/{table}"

    def history(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/history/{table}"

    def report(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/reports/{name}"


# ---------------------------------------------------------------- landing


def landable(records: DataFrame) -> DataFrame:
    """Records to land: tombstones (NULL value after a delete) are skipped, the delete itself kept."""
    return records.where(F.col("value").isNotNull()).select("value", "topic", "partition")


def land_raw(records: DataFrame, raw_path: str) -> None:
    """Append each record's JSON text unchanged under ``topic=<t>/partition=<p>/`` folders (batch)."""
    (
        landable(records)
        .write.mode("append")
        .partitionBy("topic", "partition")
        .text(raw_path)
    )


def read_landed(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw layer read back: topic, partition and the JSON text of every landed record.

    ``topic`` and ``partition`` come from the folder names.
    """
    landed = files.read_text(spark, raw_path)
    return landed.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        "value",
    )


# ---------------------------------------------------------------- staging


def _with_fields(declared: T.StructType, found: T.StructType) -> T.StructType:
    """The declared fields with their types, then the others that were found, inside structs too."""
    others = {f.name: f.dataType for f in found.fields}
    fields = []
    for field in declared.fields:
        other = others.pop(field.name, None)
        both = isinstance(field.dataType, T.StructType) and isinstance(other, T.StructType)
        fields.append(T.StructField(field.name, _with_fields(field.dataType, other) if both else field.dataType))
    return T.StructType([*fields, *(T.StructField(name, kind) for name, kind in others.items())])


def stage(spark: SparkSession, raw_topic_path: str, row_schema: T.StructType) -> DataFrame:
    """Read a topic's landed JSON envelopes keeping every field.

    The declared envelope is always there with its declared types, whatever a batch happens to hold
    (no deletes, null transaction ids, no log position). Fields that JSON inference finds beyond it,
    such as a new column of the captured table, are added.
    """
    found = spark.read.json(raw_topic_path).schema
    undeclared = T.StructType([f for f in found.fields if f.name not in ("partition", "topic")])
    schema = _with_fields(schemas.change_envelope(row_schema), undeclared)
    return spark.read.schema(schema).json(raw_topic_path).select(*schema.fieldNames())


def parse_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Change envelopes of one table parsed straight from the topic's records (declared schema)."""
    env = F.from_json(F.col("value"), schemas.change_envelope(spec.row_schema))
    return (
        records.where((F.col("topic") == spec.topic) & F.col("value").isNotNull())
        .select(env.alias("e"))
        .select("e.*")
    )


# ---------------------------------------------------------------- snapshot


def snapshot(changes: DataFrame, spec: TableSpec, deletes: str = "apply") -> DataFrame:
    """The current row per key from change envelopes (``before``, ``after``, ``source``, ``op``, ``ts_ms``).

    deletes="apply"  the newest change per key wins, a delete included; keys whose newest change is
                     a delete are omitted. Replaying the changes in order into a map gives the same.
    deletes="ignore" delete events are discarded first, then the newest remaining image per key wins,
                     so a deleted key keeps its last image.

    Output: ``id``, the row fields, ``last_op`` and ``updated_at_ms``.
    """
    if deletes == "apply":
        keyed = changes.withColumn("__key", F.coalesce(F.col("after.id"), F.col("before.id")))
    elif deletes == "ignore":
        keyed = changes.where(F.col("after").isNotNull()).withColumn("__key", F.col("after.id"))
    else:
        raise ValueError("deletes must be 'apply' or 'ignore'")
    # Only the fields the snapshot keeps travel through the shuffle.
    slim = keyed.select(
        "__key",
        "ts_ms",
        F.col("source.lsn").alias("__lsn"),
        F.col("op").alias("last_op"),
        *[F.col(f"after.{f}").alias(f) for f in spec.row_fields],
    )
    latest = dedupe.last_per_key(slim, ["__key"], ["ts_ms", "__lsn"], keep=[*spec.row_fields, "last_op", "ts_ms"])
    if deletes == "apply":
        latest = latest.where(~F.col("last_op").eqNullSafe("d"))
    return latest.select(
        F.col("__key").alias("id"),
        *spec.row_fields,
        "last_op",
        F.col("ts_ms").alias("updated_at_ms"),
    )


def clean_customers(snap: DataFrame) -> DataFrame:
    """Names with whitespace collapsed and each word capitalised; e-mail without whitespace, lower case."""
    return snap.withColumns(
        {
            "first_name": text.normalize_name("first_name"),
            "last_name": text.normalize_name("last_name"),
            "email": text.normalize_email("email"),
        }
    )


def processing(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The processing layer of a table: the snapshot with deletes applied, cleaned where the table asks."""
    snap = snapshot(changes, spec, "apply")
    return clean_customers(snap) if spec.clean else snap


def dimension(snap: DataFrame, spec: TableSpec) -> DataFrame:
    """Warehouse dimension rows: key renamed, epoch milliseconds turned into a UTC timestamp."""
    return snap.select(
        F.col("id").alias(spec.key_name),
        *spec.row_fields,
        "last_op",
        dates.epoch_ms_to_timestamp("updated_at_ms").alias("updated_at"),
    )


def customers_by_last_op(snap: DataFrame) -> DataFrame:
    """Snapshot rows per operation of their latest change, most first."""
    return snap.groupBy("last_op").agg(F.count(F.lit(1)).alias("customers")).orderBy(F.desc("customers"), F.asc("last_op"))


def email_domain_counts(snap: DataFrame) -> DataFrame:
    """Snapshot rows per e-mail domain (text after the first @), most first."""
    return (
        snap.groupBy(text.email_domain("email").alias("domain"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc_nulls_first("domain"))
    )


def customers_by_month(dim: DataFrame) -> DataFrame:
    """Dimension rows per calendar month (UTC) of their latest change, oldest first."""
    return (
        dim.groupBy(dates.month_start("updated_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("month")
    )


def duplicate_accounts(changes: DataFrame) -> DataFrame:
    """Current customers with ``person_id``, the smallest id among accounts linked by e-mail or phone, and their number.

    Phones are compared by their digits. Missing and empty contacts link nobody. Each account is linked to
    the smallest id with the same contact, so a contact shared by many adds one link for each of them.
    """
    shared_root(changes.sparkSession)
    spec = replace(CUSTOMERS, row_fields=(*CUSTOMERS.row_fields, "phone"))
    accounts = processing(changes, spec).select("id", "email", F.regexp_replace("phone", "[^0-9]", "").alias("phone")).checkpoint()
    contacts = accounts.unpivot("id", ["email", "phone"], "kind", "contact").where("contact <> ''")
    first = contacts.groupBy("kind", "contact").agg(F.min("id").alias("first"))
    groups = connected_components(contacts.join(first, ["kind", "contact"]), "id", "first").withColumnRenamed("node", "id")
    persons = accounts.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("person_id"))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return persons.join(sizes, "person_id").select("id", "person_id", "accounts")


def capture_lag(records: DataFrame) -> DataFrame:
    """Per topic and UTC day of capture: records, and the minimum, mean and maximum lag in
    milliseconds between capture (``ts_ms`` in the envelope) and the broker's record time.

    Tombstones carry no envelope and are left out; a redelivered record (same topic, partition and
    offset) counts once. The mean is an exact integer sum divided by the count.
    """
    captured = F.get_json_object(F.col("value"), "$.ts_ms").try_cast("bigint").alias("ts_ms")
    narrow = records.where(F.col("value").isNotNull()).select("topic", "partition", "offset", "timestamp", captured)
    ts_ms = F.col("ts_ms")
    lags = narrow.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic",
        F.to_date(F.timestamp_millis(ts_ms)).alias("day"),
        (F.unix_millis(F.col("timestamp")) - ts_ms).alias("lag_ms"),
    ).where(F.col("lag_ms").isNotNull())
    return (
        lags.groupBy("topic", "day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("lag_ms").alias("min_lag_ms"),
            F.try_divide(F.sum("lag_ms").cast("double"), F.count(F.lit(1)).cast("double")).alias("avg_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
        .orderBy("topic", "day")
    )
