"""A manifest of a dataset as a hash tree, with a proof for every row.

Each level of the tree is one table of nodes, numbered inside their group. A node
finds its siblings by joining that table with itself on their computed numbers;
the first node of every run then stands for their parent. Going down again, each
node passes what its descendants need for their proofs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.llm.storage import written
from coinlake.operators.common import checked_broadcast

# What a node is hashed with on the way up: the digests of its siblings before and after it.
_PATH = "array<struct<before:binary,after:binary>>"


def digest(*columns: Column) -> Column:
    """SHA-256 in hex of columns, each as its length in UTF-8 bytes, a colon and its text; null as ``-``."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _hash_of(digests: Column) -> Column:
    """The digest of a run of digests, which are hashed as hex text."""
    return F.unhex(F.sha2(_hex(digests).cast("binary"), 256))


def number_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with nth, their place in their group from 0, and n, the size of the group.

    Leaves (group, digest and others) are sorted over all tasks, so that a large
    group takes many; each task's rows then count from the rows before them. Equal
    leaves may change places, which changes no digest.
    """
    n_tasks = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["group", *[F.col(c).asc_nulls_first() for c in order], "digest", "spread"]
    rows = written(leaves.withColumn("spread", F.monotonically_increasing_id())
                   .repartitionByRange(n_tasks, *keys).withColumn("part", F.spark_partition_id()), "leaves")
    counts = rows.groupBy("group", "part").agg(F.count("*").alias("rows"))
    parts = Window.partitionBy("group")
    before = F.sum("rows").over(parts.orderBy("part")) - F.col("rows")
    counts = counts.select("group", "part", before.alias("before"), F.sum("rows").over(parts).alias("n"))
    nth = F.row_number().over(Window.partitionBy("group", "part").orderBy(*keys[1:])) - 1
    return (rows.withColumn("nth", nth).join(counts, ["group", "part"])
            .withColumn("nth", F.col("nth") + F.col("before")).drop("before", "part", "spread"))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nodes (group, n, nth, digest and others) with the digests of their siblings before and after them."""
    found = nodes
    others = [f"other{shift}" for shift in range(1, fanout)]
    for shift, other in enumerate(others, 1):
        slot = F.col("nth") % fanout
        sibling = F.col("nth").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("nth") - slot + (slot + shift) % fanout
        given = nodes.select("group", F.col("nth").alias("sibling"), F.struct(F.col("nth").alias("at"), "digest").alias(other))
        found = found.withColumn("sibling", sibling).join(given, ["group", "sibling"], "left")
    run = F.array_sort(F.array_compact(F.array(*others)))
    side = lambda keep: F.unhex(F.array_join(F.transform(F.filter(run, keep), lambda x: F.hex(x.digest)), ""))
    return found.select(*nodes.columns, side(lambda x: x.at < F.col("nth")).alias("before"),
                        side(lambda x: x.at > F.col("nth")).alias("after"))


def build_tree(leaves: DataFrame, fanout: int = 2) -> tuple[DataFrame, DataFrame]:
    """The roots (group, root), and the numbered ``leaves`` with a path each.

    Leaves have group, n, nth and digest, as ``number_leaves`` gives them, and may
    have more columns. Every ``fanout`` consecutive nodes of a group, and the fewer at
    its end, become their digest until one is left. A path lists, from the leaf up,
    the digests that stand before and after the node on its way to the root; that of
    a group's only leaf is empty. Digests are binary.
    """
    levels = [written(_with_siblings(leaves, fanout), "tree-level")]
    most = levels[0].agg(F.max("n")).first()[0] or 0
    while most > 1:
        parents = levels[-1].where((F.col("n") > 1) & (F.col("nth") % fanout == 0)).select(
            "group", F.ceil(F.col("n") / fanout).alias("n"), F.floor(F.col("nth") / fanout).alias("nth"),
            _hash_of(F.concat("before", "digest", "after")).alias("digest"))
        levels.append(written(_with_siblings(parents, fanout), "tree-level"))
        most = -(-most // fanout)
    roots = reduce(DataFrame.unionByName, [x.where("n = 1").select("group", F.col("digest").alias("root")) for x in levels])
    step = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(_PATH))
    above = None
    for depth in reversed(range(len(levels))):
        nodes = levels[depth].withColumn("path", step)
        if above is not None:
            rest = above.select("group", F.col("nth").alias("parent"), F.col("path").alias("rest"))
            nodes = (nodes.withColumn("parent", F.floor(F.col("nth") / fanout)).join(rest, ["group", "parent"], "left")
                     .withColumn("path", F.concat("path", F.coalesce("rest", F.array().cast(_PATH)))))
        if depth:
            above = written(nodes.where("n > 1").select("group", "nth", "path"), "tree-paths")
    return roots, nodes.select(*leaves.columns, "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest (hex) and its path lead to, in hex."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(_hex(step.before), node, _hex(step.after)).cast("binary"), 256))


def manifest(rows: DataFrame, group: Column, order: list[str], fanout: int = 2) -> DataFrame:
    """``rows`` (with a column leaf, a digest in hex) with subroot, root and path.

    The leaves of each group, in the order of ``order``, make a tree; the roots of
    the groups, by name in UTF-8 byte order with null first, make another above them. A path
    leads from the leaf through both. Rows with equal keys are ordered by their
    digest. An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))  # a null group joins and sorts first
    leaves = rows.withColumns({"group": name, "digest": F.unhex("leaf")}).drop("leaf")
    subroots, below = build_tree(number_leaves(leaves, order), fanout)
    tops = subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("root").alias("digest"))
    root, tops = build_tree(number_leaves(tops, ["name"]), fanout)
    groups = tops.join(root, "group").select(F.col("name").alias("group"), _hex(F.col("digest")).alias("subroot"),
                                             _hex(F.col("root")).alias("root"), F.col("path").alias("upper"))
    return (below.join(checked_broadcast(groups), "group").withColumns({"leaf": _hex(F.col("digest")), "path": F.concat("path", "upper")})
            .drop("group", "n", "nth", "digest", "upper"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The tree over all documents by language, with a proof and a tampering check for each.

    A seventh of the documents is checked with one character more in n_chars than
    the tree was built from, and must fail; the others must lead to the root. Nulls
    have a digest of their own. An empty table gives no rows.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    leaf = lambda n_chars: digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = F.when(tampered, leaf(F.col("n_chars").cast("decimal(20,0)") + 1))
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), changed.alias("changed"))
    proof = F.array_join(F.transform("path", lambda step: _hex(F.concat(step.before, step.after))), "")
    return (manifest(rows, F.col("lang"), ["doc_id"])
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof.cast("binary"), 256).alias("proof_sha256"),
                    fold(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
