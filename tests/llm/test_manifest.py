"""Merkle manifests against a plain recursive version."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from made_up import odd_documents
from scorekit.llm.manifest import fold, merkle_proofs, proof_digest, row_digest


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for every leaf its siblings level by level."""
    siblings, above, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, node in enumerate(above):
            run = level[node // 8 * 8:node // 8 * 8 + 8]
            siblings[leaf] += run[:node % 8] + run[node % 8 + 1:]
        level = [_sha("".join(level[k:k + 8])) for k in range(0, len(level), 8)]
        above = [node // 8 for node in above]
    return level[0], siblings


def _expected(rows: list[tuple]) -> dict:
    """(subroot, root, digest of the siblings) by (group, order, leaf)."""
    groups: dict = {}
    for group, order, leaf in rows:
        groups.setdefault(group, []).append((order is not None, order, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, upper = _tree([trees[g][0] for g in names])
    return {(g, order, leaf): (trees[g][0], root, _sha("".join(own + upper[k])))
            for k, g in enumerate(names) for (_, order, leaf), own in zip(sorted(groups[g]), trees[g][1])}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9}, {"a": 1, None: 1}, {"a": 700, "b": 8, "é": 65, None: 1, "Z": 64},
                                   {f"g{k:02}": 1 + k % 3 for k in range(70)}])
def test_proofs_match_a_recursive_tree(spark, sizes):
    rows = [(g, k * 7 % 1009, _sha(f"{g} {k}")) for g, n in sizes.items() for k in range(n)]
    leaves = spark.createDataFrame(rows, "group string, id int, leaf string").repartition(5)
    got = merkle_proofs(leaves, "group", "id").select(
        "*", proof_digest("proof").alias("digest"), fold("leaf", "proof").alias("folded")).collect()
    want = _expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.digest) == want[r.group, r.id, r.leaf]
        assert r.folded == r.root


def test_a_changed_row_no_longer_leads_to_the_root(spark, odd_documents):
    leaves = odd_documents.withColumn("leaf", row_digest("doc_id", "text")).withColumn(
        "changed", row_digest("doc_id", F.upper("text"))).withColumn("root", F.lit("own column"))
    rows = merkle_proofs(leaves, "source", "doc_id").select(
        "doc_id", "leaf", "changed", "root", fold("leaf", "proof").alias("kept"), fold("changed", "proof").alias("folded")).collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert r.kept == r.root
        assert (r.folded == r.root) == (r.changed == r.leaf)
    assert any(r.changed != r.leaf for r in rows)


def test_values_cannot_run_into_each_other(spark):
    row = spark.createDataFrame([("é", None, 12)], "a string, b string, c long")
    assert row.select(row_digest("a", "b", "c")).first()[0] == _sha("2:é-2:12")


def test_empty_table(spark):
    assert merkle_proofs(spark.createDataFrame([], "g string, id long, leaf string"), "g", "id").count() == 0
