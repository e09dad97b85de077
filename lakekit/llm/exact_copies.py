"""Exact copies of texts, found by a stream with durable keyed state.

The state has one entry per text ever seen and never expires: the digest of the text as key; the largest
id, where that row's content lies and the number of rows as value. It is kept on disk (RocksDB, backed up
in the checkpoint folder), so it may outgrow memory and survives lost executors. A digest met twice is
only a hint: the bytes of both texts are then compared.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.texts import whole_text
from lakekit.session import run_folder, shared_root
from lakekit.streaming import sinks

#: State on disk, without the space that each of many small stores would set aside for its logs.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def update_seen(arrivals: str, state: str, schema: str, spark) -> DataFrame:
    """Bring the state in folder ``state`` up to date with the files in ``arrivals`` not read before.

    Arrivals hold ``digest`` and ``row`` (id and locator). Returns ``digest``, ``keeper`` (the largest row)
    and ``group_size`` of all texts ever seen. Tasks count their own rows first, so the shuffle carries
    one row per digest and task however many copies there are.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        stream = spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(arrivals)
        seen = stream.groupBy("digest").agg(F.max("row").alias("keeper"), F.count("*").alias("group_size"))
        query = sinks.start_updates(seen, f"{state}/groups", f"{state}/checkpoint", available_now=True)
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return sinks.read_updates(spark, f"{state}/groups", ["digest"])


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", digest=sha256, state: str | None = None) -> DataFrame:
    """One row per document: ``id``, ``row`` (id and locator), ``keeper`` (the row that stays), ``group_size``, ``digest``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The row with the largest
    id stays, of equal ids the one that lies last. ``docs`` must be read from files, whose path and row
    number locate a text. ``state`` names a folder to keep the seen texts in; by default a new one is used.
    """
    spark = docs.sparkSession
    shared_root(spark)
    folder = run_folder(spark, "exact-copies")
    place = docs.metadataColumn("_metadata")
    located = docs.select(F.struct(F.col(id_column).alias("id"), place["file_path"].alias("file"), place["row_index"].alias("at")).alias("row"), lower_ascii(whole_text(text)).cast("binary").alias("content"))
    texts = located.select("row", "content", digest(F.col("content")).alias("digest"))
    texts.select("row", "digest").write.parquet(f"{folder}/arrivals")
    arrived = spark.read.parquet(f"{folder}/arrivals")
    groups = update_seen(f"{folder}/arrivals", state or f"{folder}/state", arrived.schema, spark)

    hits = texts.join(groups.where("group_size > 1"), "digest")
    kept = hits.where("row = keeper").select("digest", F.col("content").alias("kept"))
    clashing = hits.join(kept, "digest").where("content <> kept").select("digest").distinct().checkpoint()
    result = arrived.join(groups, "digest")
    if not clashing.isEmpty():
        apart = texts.join(clashing, "digest", "left_semi")
        exact = apart.groupBy("digest", "content").agg(F.max("row").alias("keeper"), F.count("*").alias("group_size"))
        result = result.join(clashing, "digest", "left_anti").unionByName(apart.join(exact, ["digest", "content"]).drop("content"))
    return result.select(F.col("row.id").alias("id"), "row", "keeper", "group_size", "digest")
