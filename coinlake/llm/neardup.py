"""Groups of near-duplicate documents by the similarity of their word shingles.

SuperMinHash signatures: each shingle visits the slots of a signature in an order
of its own and leaves a rank that grows with every step, so slots are correlated
and estimates vary less than with independent hashes; a text stops as soon as no
further step can lower a slot. Documents that agree in a band of slots are
compared on their full sets, and confirmed links are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm.bitfilter import mark, passes
from coinlake.llm.components import components
from coinlake.llm.storage import written
from coinlake.llm.wordbytes import LOWER, NONSPACE, blocks, each_text, group_counts, hashes, join, mix, spans

# A pair of similarity 0.8 agrees in no band with a chance of 5 in a million.
BANDS, ROWS = 40, 6
_SLOTS = BANDS * ROWS
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PARITY_WORDS = 32
_LEVEL = 56  # a rank holds its step above this bit and a random fraction below


def shingle_sets(texts: list[bytes], k: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``k``-word shingles of each text.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    A text of fewer words has its whole sequence as its only shingle, one
    without words none.
    """
    data, firsts = join(texts)
    data = LOWER[data]
    starts, ends = spans(data, NONSPACE)
    words = hashes(data, starts, ends)
    counts = group_counts(firsts, starts)
    n = max(0, len(words) - k + 1)
    full = np.zeros(n, np.uint64)
    for j in range(k):
        full = mix(full * _STEP + words[j:j + n] + np.uint64(j))
    out, at = [], 0
    for count in counts.tolist():
        if count >= k:
            s = np.sort(full[at:at + count - k + 1])
            out.append(s[np.append(True, s[1:] != s[:-1])])
        else:
            one = np.uint64(count)
            for w in words[at:at + count]:
                one = mix(np.atleast_1d(one ^ w))[0]
            out.append(np.full(min(count, 1), one, np.uint64))
        at += count
    return out


def signatures(sets: list[np.ndarray], slots: int = _SLOTS) -> np.ndarray:
    """SuperMinHash signature of each non-empty set, one row of ranks each."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    items = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    ranks = np.full((len(sets), slots), np.iinfo(np.uint64).max, np.uint64)
    flat = ranks.reshape(-1)
    order = None  # per item, the slots it has not visited yet
    for level in range(slots):
        noise = mix(items + np.uint64(int(_STEP) * (level + 1) % 2**64))
        pick = level + (mix(noise) % np.uint64(slots - level)).astype(np.int64)
        if level == 0:
            slot = pick
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(items), 1))
                order[np.arange(len(items)), first] = 0
            row = np.arange(len(items))
            slot = order[row, pick].astype(np.int64)
            order[row, pick] = order[:, level]
        np.minimum.at(flat, owner * slots + slot, (np.uint64(level) << np.uint64(_LEVEL)) | (noise >> np.uint64(8)))
        unfinished = ranks.max(1, initial=0) >= np.uint64(level + 1) << np.uint64(_LEVEL)
        some = unfinished[owner]
        if not some.any():
            break
        if not some.all():
            items, owner = items[some], owner[some]
            order = order[some] if order is not None else None
        if level == 0:
            first = pick[some]
    return ranks


def band_hashes(ranks: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature, different between bands."""
    parts = ranks.reshape(len(ranks), BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(ranks), BANDS))
    for k in range(ROWS):
        out = mix(out * _STEP + parts[:, :, k])
    return out


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """2,048 bits of each set in 64-bit integers: whether an odd number of its items falls on the bit.

    Shared items cancel out between two sets, so their bits differ in no more
    places than the sets have items of their own.
    """
    items = np.concatenate(sets) if len(sets) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), np.fromiter(map(len, sets), np.int64, len(sets)))
    out = np.zeros((len(sets), _PARITY_WORDS), np.uint64)
    word = owner * _PARITY_WORDS + (items >> np.uint64(6)).astype(np.int64) % _PARITY_WORDS
    np.bitwise_xor.at(out.reshape(-1), word, np.uint64(1) << (items & np.uint64(63)))
    return out


def may_link(percent: int) -> str:
    """SQL that holds for every pair of at least ``percent`` similarity, and for few others.

    Reads the sizes a_n and b_n and the parities a_bits and b_bits. Differing
    bits are a lower bound of the items that only one of the sets has.
    """
    apart = " + ".join(f"bit_count(a_bits[{k}] ^ b_bits[{k}])" for k in range(_PARITY_WORDS))
    return (f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n) AND "
            f"{100 + percent} * ({apart}) <= {100 - percent} * (a_n + b_n)")


_SKETCH = "n_shingles long, node binary, bands array<long>, bits array<long>"


def _sketch(k: int):
    """Set size, a 128-bit name of the set, band hashes and parities of each document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in blocks(each_text(batch.column("text"))):
                sets = shingle_sets(texts, k)
                names = [np.array([mix(s).sum(), mix(s ^ _STEP).sum()], np.uint64).tobytes() if len(s) else None
                         for s in sets]
                full = [s for s in sets if len(s)]
                bands, bits = (iter(x.view(np.int64)) for x in (band_hashes(signatures(full)), parities(full)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(names, pa.binary()),
                     *(pa.array([next(x) if len(s) else None for s in sets], pa.list_(pa.int64()))
                       for x in (bands, bits))],
                    ["doc_id", "n_shingles", "node", "bands", "bits"])
                done += len(texts)
    return sketch


def _full_sets(k: int, bits: np.ndarray):
    """Names and full sets of the documents whose id may be marked in ``bits``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = passes(bits, batch.column("key").to_numpy().view(np.uint64))
            for texts in blocks(each_text(batch.column("text").take(pa.array(some)))):
                found = [s for s in shingle_sets(texts, k) if len(s)]
                names = [np.array([mix(s).sum(), mix(s ^ _STEP).sum()], np.uint64).tobytes() for s in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.binary()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                    ["node", "shingles"])
    return sets


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` of 100.

    ``docs`` has doc_id and text; other columns are not read. Returns (doc_id,
    n_shingles, component_id, kept): the smallest doc_id that is reachable over
    links, and whether that is the document's own. Texts that are null, empty or
    white space have no shingles and link with nothing. Rows with a null doc_id
    link others but stand for no group. An empty table gives no rows.

    Documents with equal sets are one node from the start. In each bucket of a
    band, the nodes are first compared with two of them: the one that shares most
    buckets with others, and one that differs from band to band. So a node meets
    many members of a large group, which joins it over few links. Only nodes of a bucket
    that are still in different groups are then compared with each other, unless
    their sizes or parities prove that they have too little in common. Full sets
    are made only for documents that share a bucket.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", "text")
    sketches = written(texts.mapInArrow(_sketch(shingle_words), f"doc_id {id_type}, {_SKETCH}"), "sketches")
    nodes = written(sketches.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("bits").alias("bits")), "nodes")
    held = nodes.select("node", "n", F.explode("bands").alias("band"))
    shared = written(held.join(held.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"), "buckets")
    popular = shared.groupBy("node").agg(F.sum("size").alias("popularity"))
    leaders = shared.join(popular, "node").groupBy("band").agg(
        F.max(F.struct("popularity", "node", "n")).alias("popular"),
        F.max(F.struct(F.xxhash64("node", "band").alias("popularity"), "node", "n")).alias("random"))
    leaders = leaders.select("band", F.explode(F.array_distinct(F.array("popular", "random"))).alias("top")).select(
        "band", "top.node", "top.n")

    pair = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    first = (shared.select("band", F.col("node").alias("x"), F.col("n").alias("a_n"))
             .join(leaders.select("band", F.col("node").alias("y"), F.col("n").alias("b_n")), "band")
             .where("x != y").where(f"100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n)")
             .select(*pair("x", "y")).distinct())
    first = written(first, "pairs")

    compared = shared.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    bits = mark(compared.select(F.xxhash64("doc_id").alias("key")))
    sets = written(texts.withColumn("key", F.xxhash64("doc_id"))
                   .mapInArrow(_full_sets(shingle_words, bits), "node binary, shingles array<long>")
                   .dropDuplicates(["node"]), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set")), "a")
                .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set")), "b")
                .select("a", "b", (F.size("a_set") + F.size("b_set")).alias("total"),
                        F.size(F.array_intersect("a_set", "b_set")).alias("common")))
        return both.where(f"100 * common >= {percent} * (total - common)").select("a", "b")

    links = written(confirmed(first), "links")
    groups = components(links)
    placed = (shared.join(groups, "node", "left")
              .select("band", "node", "n", F.coalesce("component", "node").alias("component")))
    # A bucket's largest group isn't compared with itself: only nodes outside of it look for partners.
    open_bands = (placed.groupBy("band", "component").agg(F.count("*").alias("held")).groupBy("band")
                  .agg(F.max(F.struct("held", "component")).alias("main"), F.count("*").alias("groups"))
                  .where("groups > 1").select("band", F.col("main.component").alias("main")))
    placed = written(placed.join(open_bands, "band").join(nodes.select("node", "bits"), "node")
                     .withColumn("main", F.col("component") == F.col("main")), "open-buckets")
    side = lambda x: placed.select("band", F.col("node").alias(x), F.col("n").alias(f"{x}_n"),
                                   F.col("main").alias(f"{x}_main"), F.col("component").alias(f"{x}_in"),
                                   F.col("bits").alias(f"{x}_bits"))
    rest = (side("a").where("NOT a_main").join(side("b"), "band").where("a_in != b_in AND (b_main OR a < b)")
            .where(may_link(percent)).select(*pair("a", "b")).distinct()
            .join(first, ["a", "b"], "left_anti"))
    more = written(confirmed(rest), "links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    placed = nodes.join(groups, "node", "left").select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    least = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = placed.join(least, "component").select("node", "component_id")
    found = sketches.select("doc_id", "n_shingles", "node").join(of_node, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=2)
