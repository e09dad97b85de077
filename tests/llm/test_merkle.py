"""The Merkle manifest against a tree built level by level, over small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lakekit.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root over some digests and the siblings of each."""
    siblings, level = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        runs = [level[i : i + fanout] for i in range(0, len(level), fanout)]
        for run in runs:
            for own, below in run:
                for i in below:
                    siblings[i] += [other for other, ids in run if ids is not below]
        level = [(digest(*(d for d, _ in run)), [i for _, ids in run for i in ids]) for run in runs]
    return level[0][0], siblings


@pytest.mark.parametrize("rows, fanout, levels", [(90, 2, 2), (60, 3, 1), (1, 2, 8), (0, 2, 8)])
def test_manifest_equals_a_tree_built_level_by_level(spark, monkeypatch, rows, fanout, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    draw = random.Random(rows)
    made = [(draw.choice([None, 5, i]), draw.choice(["hot", "hot", "hot", None, "", "Z", "é"]), draw.choice([None, "é", str(i)])) for i in range(rows)]
    made += made[:3]  # repeated rows
    table = spark.createDataFrame(made, "id long, group string, path string")
    written = [digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)) for row in made]
    groups = {}
    for (key, group, _), leaf in zip(made, written):
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[name])], fanout) for name in names]
    root, above = tree([top for top, _ in trees], fanout) if trees else (None, [])
    expected = sorted((leaf, top, root, below + up) for name, (top, siblings), up in zip(names, trees, above) for (*_, leaf), below in zip(sorted(groups[name]), siblings))

    manifest = merkle.merkle_manifest(table, merkle.digest_of([F.col(c) for c in table.columns]), "group", "id", ["path"], fanout)
    found = manifest.select("leaf", "subroot", "root", merkle.siblings_of(F.col("path")), merkle.fold_path(F.col("leaf"), F.col("path"))).collect()
    assert sorted(tuple(row)[:4] for row in found) == expected
    assert all(row[4] == root for row in found)


def test_altered_rows_are_found(spark):
    table = spark.createDataFrame([(i, "a" if i % 3 else None, i, i + (i == 7)) for i in range(20)], "id long, leaf string, sent int, got int")
    found = merkle.check_received(table, [F.col("id"), F.col("sent")], [F.col("id"), F.col("got")], "leaf", "id").collect()
    assert [r.id for r in found if not r.verified] == [7] and len(found) == 20
