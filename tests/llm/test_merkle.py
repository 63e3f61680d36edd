"""Manifests against a plain tree built in one list."""

import hashlib

import pytest

from keyscout.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and, for each leaf, its siblings."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            path += level[i ^ 1 : (i ^ 1) + 1]
        level, at = [h(*level[i : i + 2]) for i in range(0, len(level), 2)], [i // 2 for i in at]
    return level[0], paths


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_matches_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    langs = ["en"] * 75 + ["de"] * 8 + [None] * 3 + ["é"] * 1 + [""] * 2 + ["fr"] * 33
    rows = [(i * 37 % 1000, lang, None if i % 5 == 0 else f"tëxt {i}") for i, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("root", merkle.F.lit("old"))
    table = table.withColumn("leaf", merkle.leaf_digest("id", "lang", "text"))
    proved = merkle.manifest(table, "id", "lang").withColumns({"folded": merkle.folded("leaf", "proof"), "siblings": merkle.proof_digest("proof")})
    found = {r.id: r for r in proved.collect()}

    def part(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append((row[0], h(*map(part, row))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for _, leaf in groups[lang]]) for lang in order}
    root, over = tree([trees[lang][0] for lang in order])
    assert len(found) == len(rows)
    for lang, further in zip(order, over):
        for (key, leaf), path in zip(groups[lang], trees[lang][1]):
            row = found[key]
            assert (row.leaf.hex(), row.subroot.hex(), row.root.hex(), row.folded.hex()) == (leaf, trees[lang][0], root, root)
            assert row.siblings.hex() == h(*path, *further)


def test_one_row_and_none(spark):
    table = spark.createDataFrame([(None, None)], "id long, lang string").withColumn("leaf", merkle.leaf_digest("id", "lang"))
    row = merkle.manifest(table, "id", "lang").first()
    assert row.leaf == row.subroot == row.root == hashlib.sha256(b"--").digest() and row.proof == b""
    assert merkle.manifest(table.limit(0), "id", "lang").count() == 0
    repeated = merkle.manifest(table.union(table), "id", "lang").collect()
    assert len(repeated) == 2 and len({r.root for r in repeated}) == 1
