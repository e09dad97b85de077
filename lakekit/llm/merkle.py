"""A Merkle manifest of a table: one digest over all rows, and for every row the proof that it is in there.

Rows are hashed in order within their group (``subroot``), then the groups' digests in order of the group
(``root``): every ``fanout`` consecutive digests become one, the SHA-256 of their concatenated hexadecimal
text, until a single one is left.

The tree is built by grouping. A row's rank in its group is cut into digits. Grouping by all digits but the
lowest joins the nodes of one parent, and so on upwards, each grouping nesting the structs of the one before.
After ``BLOCK_LEVELS`` groupings a block is complete: a row that nests ``fanout ** BLOCK_LEVELS`` leaves at
most, so that a group of any size is spread over many tasks. The digests of the blocks are the leaves of the
next tier. On the way back each block is unfolded, and every node is given the siblings on its path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakekit.session import run_folder

#: Levels of the tree nested in one row: 256 leaves with a fanout of two.
BLOCK_LEVELS = 8
#: A path has one entry for each level, lowest first: the digests beside the own one.
PATH = "array<struct<before: array<string>, after: array<string>>>"


def digest_of(values: Sequence[Column]) -> Column:
    """SHA-256 of some values, each written as ``-`` if null, else as its length in UTF-8 bytes, a colon and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined_digest(digests: Column) -> Column:
    """SHA-256 of an array of hexadecimal digests, concatenated as text."""
    return F.sha2(F.array_join(digests, ""), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path; another than the manifest's if leaf or path were altered."""
    return F.aggregate(path, leaf, lambda digest, level: joined_digest(F.concat(level["before"], F.array(digest), level["after"])))


def siblings_of(path: Column) -> Column:
    """All digests of a path, level by level and left to right."""
    return F.flatten(F.transform(path, lambda level: F.concat(level["before"], level["after"])))


def _ranked(leaves: DataFrame, folder: str) -> DataFrame:
    """Leaves (``group``, ``key``, ``digest``, ``item``) as nodes with their ``rank`` in the group and its ``size``.

    They are written in the order of group, key and digest. A row's place in its file and the rows in the
    files before it give its rank, so that a large group is sorted by many tasks.
    """
    order = [F.asc_nulls_first(c) for c in ("group", "key", "digest")]
    leaves.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)
    written = leaves.sparkSession.read.parquet(folder)
    place = written.metadataColumn("_metadata")
    part = F.regexp_extract(place["file_name"], r"^part-(\d+)", 1).cast("int")
    placed = written.select("group", "digest", "item", part.alias("part"), place["row_index"].alias("at"))
    files = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(files.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = placed.groupBy("group", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    shifts = runs.select(F.col("group").alias("of"), F.col("part").alias("in"), (before - F.col("first")).alias("shift"), F.sum("n").over(files).alias("size"))
    return placed.join(shifts, F.expr("group <=> of and part = in")).select("group", "size", (F.col("at") + F.col("shift")).alias("rank"), "digest", "item")


def _nodes_at(level: int, fanout: int) -> Column:
    """How many nodes a group has so many levels above those that ``size`` counts."""
    return F.expr(f"(size + {fanout**level - 1}L) div {fanout**level}L")


def _blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nest ranked nodes into blocks: one row with ``digest`` and the tree below (``item``) for each ``block``.

    Only the first step moves rows: all groupings include the keys that it deals them by.
    """
    digits = [F.expr(f"rank div {fanout**i}L % {fanout}L").alias(f"digit{i}") for i in range(BLOCK_LEVELS)]
    rows = nodes.select("group", "size", F.expr(f"rank div {fanout**BLOCK_LEVELS}L").alias("block"), *digits, "digest", "item").repartition("group", "block")
    for level in range(BLOCK_LEVELS):
        parent = ["group", "size", "block", *(f"digit{i}" for i in range(level + 1, BLOCK_LEVELS))]
        children = F.sort_array(F.collect_list(F.struct(f"digit{level}", "digest", "item")))
        rows = rows.groupBy(*parent).agg(children.alias("children"))
        digests = F.col("children.digest")
        digest = F.when(_nodes_at(level, fanout) > 1, joined_digest(digests)).otherwise(digests[0])
        rows = rows.select(*parent, digest.alias("digest"), F.transform("children", lambda c: F.struct(c["digest"], c["item"])).alias("item"))
    return rows


def _unfold(blocks: DataFrame, above: DataFrame, fanout: int) -> DataFrame:
    """The nodes in some blocks (``digest``, ``item``) with ``path`` and whatever else ``above`` has for their block.

    Each block has one row on either side. They meet by grouping, and each level is emitted by a transform.
    """
    given = [c for c in above.columns if c not in ("group", "block")]
    met = blocks.select("group", "block", "size", "item").unionByName(above, allowMissingColumns=True)
    rows = met.groupBy("group", "block").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "item", *given)])
    rest = [c for c in given if c != "path"]
    for level in reversed(range(BLOCK_LEVELS)):
        digests, several = F.col("item.digest"), _nodes_at(level, fanout) > 1

        def placed(child: Column, i: Column) -> Column:
            beside = F.array(F.struct(F.slice(digests, F.lit(1), i).alias("before"), F.slice(digests, i + 2, F.lit(fanout)).alias("after")))
            path = F.concat(F.when(several, beside).otherwise(F.array().cast(PATH)), F.col("path"))
            return F.struct(child["digest"].alias("digest"), child["item"].alias("item"), path.alias("path"))

        rows = rows.select("group", "block", "size", *rest, F.explode(F.transform("item", placed)).alias("node"))
        rows = rows.select("group", "block", "size", *rest, "node.*")
    return rows


def _tree(leaves: DataFrame, folder: str, fanout: int, meet) -> DataFrame:
    """The leaves with their paths. ``meet`` is given the tops (``group``, ``digest``) and returns what lies above them."""
    spark, tiers = leaves.sparkSession, []
    nodes = _ranked(leaves, f"{folder}/leaves")
    while True:
        path = f"{folder}/blocks-{len(tiers)}"
        _blocks(nodes, fanout).write.parquet(path)
        tiers.append(spark.read.parquet(path))
        if tiers[-1].where("block > 0").isEmpty():
            break
        nodes = tiers[-1].select("group", _nodes_at(BLOCK_LEVELS, fanout).alias("size"), F.col("block").alias("rank"), "digest", F.col("block").alias("item"))
    above = meet(tiers[-1].select("group", "digest")).withColumn("block", F.lit(0).cast("long"))
    while True:
        unfolded = _unfold(tiers.pop(), above, fanout)
        if not tiers:
            return unfolded.drop("block", "size")
        above = unfolded.drop("block", "size", "digest").withColumnRenamed("item", "block")


def merkle_manifest(rows: DataFrame, leaf: Column, group: str, key: str, keep: Sequence[Column] = (), fanout: int = 2) -> DataFrame:
    """For every row: ``row`` (key and ``keep`` columns), its digest ``leaf``, the ``subroot`` of its group, the ``root`` of all, its ``path``.

    Leaves ascend by key within a group, groups by their UTF-8 bytes; null comes first in both. Rows with
    equal keys are ordered by their digests, equal rows each have a place of their own. An empty table has
    an empty manifest. ``fold_path(leaf, path)`` gives the root.
    """
    folder = run_folder(rows.sparkSession, "merkle")
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("digest"), F.struct(F.col(key), *keep).alias("item"))

    def root_above(top: DataFrame) -> DataFrame:
        return top.select("group", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))

    def groups_above(tops: DataFrame) -> DataFrame:
        subroots = tops.select(F.lit(0).alias("group"), F.col("group").alias("key"), "digest", F.struct("group").alias("item"))
        placed = _tree(subroots, f"{folder}/groups", fanout, root_above)
        return placed.select("item.group", "path", F.col("digest").alias("subroot"), "root")

    proofs = _tree(leaves, f"{folder}/rows", fanout, groups_above)
    return proofs.select(F.col("item").alias("row"), F.col("digest").alias("leaf"), "subroot", "root", "path")


def check_received(rows: DataFrame, sent: Sequence[Column], received: Sequence[Column], group: str, key: str) -> DataFrame:
    """Make the manifest of the ``sent`` values of every row and check the ``received`` ones against it.

    One row for each row: its key, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (over the siblings on its
    path), ``folded_root`` (what the received values lead to) and ``verified``, whether that is the root.
    """
    manifest = merkle_manifest(rows, digest_of(sent), group, key, [digest_of(received).alias("__received")])
    folded = fold_path(F.col("row.__received"), F.col("path"))
    proofs = manifest.select(F.col("row")[key].alias(key), "leaf", "subroot", "root", joined_digest(siblings_of(F.col("path"))).alias("proof_sha256"), folded.alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
