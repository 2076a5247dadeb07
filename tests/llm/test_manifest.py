"""The Merkle tree against one built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from keytrail.llm import manifest as merkle
from keytrail.llm.manifest import folded, leaf, manifest, siblings

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def expected(rows: list[tuple]) -> dict:
    """Leaf, subroot, root and siblings of each doc_id."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"

    def tree(nodes: list[str]) -> tuple[str, list[str]]:
        at, beside = list(range(len(nodes))), [""] * len(nodes)
        while len(nodes) > 1:
            for k, own in enumerate(at):
                first = own // 16 * 16
                beside[k] += "".join(nodes[first:own] + nodes[own + 1 : first + 16])
                at[k] = own // 16
            nodes = [digest(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
        return nodes[0], beside

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(r for r in rows if r[1] == s) for s in sources}
    leaves = {s: [digest(*map(field, r)) for r in members[s]] for s in sources}
    trees = {s: tree(leaves[s]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return {
        r[0]: (own, trees[s][0], root, beside + top)
        for s, top in zip(sources, above)
        for r, own, beside in zip(members[s], leaves[s], trees[s][1])
    }


@pytest.mark.parametrize("levels", [1, 2])
def test_trees_of_many_sizes(spark, levels):
    # With one level in a block, the largest source takes two rounds of exchange, the last subtree being incomplete.
    sizes = {None: 3, "": 1, "a": 16, "é": 17, "z": 600, "Z": 256, **{f"s{k}": 1 for k in range(14)}}
    names = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(7 * k % 1009, s, None if k % 5 else "de", k, None if k % 11 == 0 else "Üä" * (k % 4)) for k, s in enumerate(names)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("received", leaf("doc_id", "source", "lang", "n_chars", F.lower("text")))
    found = manifest(docs, carried=("received",), levels=levels).select(
        "doc_id", "leaf", "subroot", "root", siblings(F.col("proof")).alias("beside"),
        (folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("sound"),
        (folded(F.col("received"), F.col("proof")) == F.col("root")).alias("same"), F.coalesce(F.lower("received") == F.col("leaf"), F.lit(False)).alias("unchanged")).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in found} == expected(rows)
    assert all(r.sound and r.same == r.unchanged for r in found)
    assert {r.same for r in found} == {True, False}


def test_repeated_and_incomplete_rows(spark):
    rows = [(1, "a", "de", 1, "x")] * 3 + [(None, None, None, None, None)] * 2 + [(1, "a", "de", 2, "y" * 1_000_000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("top", F.lit(1)).withColumn("path", F.lit(2))
    found = manifest(docs).withColumn("sound", folded(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert len(found) == len(rows) and all(r.sound for r in found)
    assert len({r.root for r in found}) == 1


def test_a_single_document_is_the_root(spark):
    docs = spark.createDataFrame([(1, "a", "de", 1, "x")], SCHEMA)
    only = manifest(docs).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert manifest(docs.limit(0)).collect() == []


def test_proofs_are_not_stored(spark, monkeypatch):
    stored, write = [], merkle.materialize
    monkeypatch.setattr(merkle, "materialize", lambda table, name: stored.append(table.schema.simpleString()) or write(table, name))
    docs = spark.range(300).selectExpr("id AS doc_id", "'a' AS source", "'de' AS lang", "1L AS n_chars", "'x' AS text")
    # Only the few sources keep theirs.
    assert manifest(docs).count() == 300
    assert [schema for schema in stored if "leaves" in schema or "doc_id" in schema and "proof" in schema] == []
