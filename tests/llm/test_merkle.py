"""The hash tree over a dataset against one built level by level in memory."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from coinlake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, more: int = 0) -> str:
    values = (row.doc_id, row.source, row.lang, None if row.n_chars is None else row.n_chars + more, row.text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def paths(nodes: list[str], fanout: int) -> tuple[str, list]:
    """The root, and for each node the digests before and after it on the way up."""
    places, out = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for found, at in zip(out, places):
            run, slot = runs[at // fanout], at % fanout
            found.append(("".join(run[:slot]), "".join(run[slot + 1:])))
        places, nodes = [at // fanout for at in places], [sha("".join(run)) for run in runs]
    return nodes[0], out


def brute(rows: list, fanout: int) -> dict:
    groups = {}
    for r in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))):
        groups.setdefault(r.lang, []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: paths([leaf(r) for r in groups[g]], fanout) for g in names}
    root, tops = paths([trees[g][0] for g in names], fanout)
    return {leaf(r): (trees[g][0], root, path + top) for g, top in zip(names, tops) for r, path in zip(groups[g], trees[g][1])}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"s{i % 3}", ["en", "en", "en", "fr", None, "", "é", "z"][i % 8] if i < 90 else "en", None if i % 5 == 0 else i,
             [None, "", "a:b", "ü" * 9, "x" * 50_000][i % 5]) for i in range(101)]
    rows += [(5, "again", "en", 1, "x"), (None, None, "only", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_tree_equals_brute_force(docs, fanout):
    rows = docs.withColumn("leaf", merkle.digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]))
    clashing = rows.select("leaf", "lang", "doc_id", F.lit(1).alias("at"), F.lit(2).alias("rows"))
    found = merkle.manifest(clashing, F.col("lang"), ["doc_id"], fanout).collect()
    want = brute(docs.collect(), fanout)
    assert len(found) == 103
    for r in found:
        path = [(step.before.hex(), step.after.hex()) for step in r["path"]]
        assert (r.subroot, r.root, path) == want[r.leaf]


def test_proofs_find_tampering(spark, docs, tmp_path):
    docs.where("doc_id IS NOT NULL AND source != 'again'").write.parquet(f"{tmp_path}/documents.parquet")
    rows = spark.read.parquet(f"{tmp_path}/documents.parquet").collect()
    want, by_id = brute(rows, 2), {r.doc_id: r for r in rows}
    found = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert len(found) == 101
    for r in found:
        doc = by_id[r.doc_id]
        subroot, root, path = want[leaf(doc)]
        changed = zlib.crc32(str(r.doc_id).encode()) % 7 == 0
        node = leaf(doc, changed)
        for before, after in path:
            node = sha(before + node + after)
        assert tuple(r)[1:] == (leaf(doc), subroot, root, sha("".join(a + b for a, b in path)), node, node == root)
        assert r.verified == (not changed or doc.n_chars is None)


def test_repeated_and_missing_rows(spark, docs):
    rows = docs.select("lang", "doc_id", F.sha2("source", 256).alias("leaf"))
    assert merkle.manifest(rows.limit(0), F.col("lang"), ["doc_id"]).collect() == []
    same = spark.range(9).select(F.lit(7).alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.lit("x"), 256).alias("leaf"))
    found = merkle.manifest(same, F.col("lang"), ["doc_id"]).select("root", merkle.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(found) == 9 and all(r.root == r.folded for r in found)
