"""Removal of passages that a later document repeats from an earlier one.

A passage is a run of enough words, wherever it starts and ends and however its
lines are broken. Every such run belongs to the first document that has it, and
is cut from later ones, word by word.

To compare few rows, neighbouring runs are put together in segments. The runs of
a segment have the same anchor: the least hash among the shorter runs inside
them, which depends on nothing else, so that equal runs have equal anchors.
Anchors of one document only are left out. Equal segments are compared as a
whole, and single runs only between different segments with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm.bitfilter import mark, passes
from coinlake.llm.storage import written
from coinlake.llm.wordbytes import NONSPACE, blocks, each_text, hashes, join, mix, spans

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, from the hashes of the words."""
    total, done, part, width = words[:0], 0, words, 1
    while width <= n:  # runs of 1, 2, 4 ... words, put together by the binary digits of n
        if n & width:
            rest = part[done:]
            total = mix(total[:len(rest)] * _FACTOR + rest) if done else rest
            done += width
        part, width = mix(part[:-width] * _FACTOR + part[width:]), 2 * width
    return total


def least(values: np.ndarray, n: int) -> np.ndarray:
    """The least of the ``n`` values from each position on."""
    width = 1
    while 2 * width <= n:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (n - width)], values[n - width:]) if len(values) > n - width else values[:0]


def text_anchors(texts: list[bytes], min_words: int) -> tuple[np.ndarray, ...]:
    """Hashes of all words; of every run of ``min_words`` words its first word, anchor and text; where segments begin."""
    data, firsts = join(texts)
    starts, ends = spans(data, NONSPACE)
    words = hashes(data, starts, ends)
    owner = np.searchsorted(firsts, starts, side="right") - 1
    n_runs, part = max(0, len(words) - min_words + 1), (min_words + 1) // 2
    at = np.flatnonzero(owner[:n_runs] == owner[len(owner) - n_runs:])
    anchors, owner = least(run_hashes(words, part), min_words - part + 1)[at], owner[at]
    opens = np.ones(len(at), bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    return words, at, anchors, owner, opens


def text_segments(texts: list[bytes], min_words: int) -> tuple[np.ndarray, ...]:
    """Every run of ``min_words`` words as its hash and segment number; every segment as its hash, anchor and text."""
    words, at, anchors, owner, opens = text_anchors(texts, min_words)
    runs = run_hashes(words, min_words)[at]
    heads, segment = np.flatnonzero(opens), np.cumsum(opens) - 1
    placed = mix(runs + (np.arange(len(runs)) - heads[segment]).astype(np.uint64) * _FACTOR)
    sums = np.add.reduceat(placed, heads) if len(heads) else placed
    return runs, segment, mix(sums + _FACTOR), anchors[heads], owner[heads]


def cut_runs(text: bytes, repeated: np.ndarray, min_words: int) -> tuple[bytes, int]:
    """The text without the runs and segments of these hashes, and how many lines lost words.

    Lines that lose all their words go. A text that has no words left becomes empty.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends = spans(data, NONSPACE)
    runs, segment, segments, _, _ = text_segments([text], min_words)
    found = np.flatnonzero(np.isin(runs, repeated) | np.isin(segments, repeated)[segment])
    edges = np.zeros(len(starts) + 1, np.int64)
    edges[found] += 1
    edges[found + min_words] -= 1
    kept = np.cumsum(edges[:-1]) == 0
    breaks = np.flatnonzero(data == 10)
    bounds = np.searchsorted(starts, np.concatenate([[0], breaks, [len(data)]])).tolist()
    gone = np.append(0, np.cumsum(~kept)).tolist()
    lines, n_cut = [], 0
    for line, lo, hi in zip(text.split(b"\n"), bounds, bounds[1:]):
        if gone[lo] == gone[hi]:
            lines.append(line)
            continue
        n_cut += 1
        change = np.flatnonzero(np.diff(np.concatenate([[False], kept[lo:hi], [False]]))) + lo
        if len(change):
            indent = line[:len(line) - len(line.lstrip())] if kept[lo] else b""
            lines.append(indent + b" ".join(text[starts[a]:ends[b - 1]] for a, b in zip(change[::2], change[1::2])))
    return (b"\n".join(lines) if kept.any() else b""), n_cut


def _anchor_rows(min_words: int):
    """The anchors of every document, each once."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(each_text(batch.column("text"))):
                _, _, anchors, owner, opens = text_anchors(texts, min_words)
                anchors, owner = anchors[opens], owner[opens]
                order = np.lexsort((anchors, owner))
                anchors, owner = anchors[order], owner[order]
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64))], ["anchor"])
    return rows


def _segment_rows(min_words: int, bits: np.ndarray):
    """Segments whose anchors are among ``bits``, with their different runs."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in blocks(each_text(batch.column("text"))):
                runs, segment, segments, anchors, owner = text_segments(texts, min_words)
                some = passes(bits, anchors)
                wanted = np.zeros(len(segments), bool)
                wanted[some] = True
                inside = np.flatnonzero(wanted[segment])
                _, once = np.unique(mix(runs[inside] + mix(segment[inside].astype(np.uint64))), return_index=True)
                inside = inside[np.sort(once)]
                ends = np.cumsum(np.bincount(segment[inside], minlength=len(segments))[some])
                ids = pa.array(owner[some] + done)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(ids), batch.column("copy").take(ids),
                     pa.array(anchors[some].view(np.int64)), pa.array(segments[some].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                              pa.array(runs[inside].view(np.int64)))],
                    ["doc_id", "copy", "anchor", "segment", "runs"])
                done += len(texts)
    return rows


def _later(rows: DataFrame, key: str) -> DataFrame:
    """Rows (doc, key) whose key an earlier document has too."""
    firsts = rows.groupBy(key).agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").select(key, "first")
    return rows.join(firsts, key).where("doc != first").select("doc", key)


def _cutter(min_words: int):
    """A column function of a text and hashes of repeated runs: what ``cut_runs`` returns."""
    @F.arrow_udf("struct<text:string,cut_lines:int>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        found = [cut_runs(t, np.array(x.as_py(), np.int64).view(np.uint64), min_words) if x.is_valid else (None, 0)
                 for t, x in zip(each_text(texts), repeated)]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in found], pa.binary()).cast(pa.string()), pa.array([n for _, n in found], pa.int32())],
            ["text", "cut_lines"])

    return cut


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut from every text the passages that an earlier document has.

    ``docs`` has an integer doc_id and text; all columns are returned, the text
    without the passages, plus ``cut_lines``, how many lines lost words. A passage
    is a run of at least ``min_words`` words between white space. Earlier means a
    smaller doc_id; rows that share an id but not the text come in order of the
    text's hash, and equal rows stay equal. Rows with a null doc_id or text, and
    texts of fewer words, stay as they are. A text that is repeated whole becomes
    empty. An empty table gives no rows.
    """
    copy = F.xxhash64("text")
    keyed = docs.select(F.col("doc_id").cast("long"), copy.alias("copy"), "text").where(
        "doc_id IS NOT NULL AND text IS NOT NULL")
    shared = keyed.select("text").mapInArrow(_anchor_rows(min_words), "anchor long").groupBy("anchor").count().where("count > 1")
    segments = written(keyed.mapInArrow(_segment_rows(min_words, mark(shared.select("anchor"))),
                                        "doc_id long, copy long, anchor long, segment long, runs array<long>"),
                       "text-segments").withColumn("doc", F.struct("doc_id", "copy"))
    whole = _later(segments.select("doc", "segment"), "segment")
    # Documents with equal segments have equal runs, so the first of them stands for all.
    several = mark(segments.groupBy("anchor").agg(F.min("segment").alias("a"), F.max("segment").alias("b"))
                   .where("a != b").select("anchor"))
    mixed = segments.where(F.arrow_udf(lambda keys: _among(several, keys), "boolean")("anchor"))
    firsts = mixed.groupBy("segment").agg(F.min("doc").alias("doc"))
    runs = written(mixed.join(firsts, ["segment", "doc"]).select("doc", F.explode("runs").alias("run")), "mixed-runs")
    cuts = (whole.withColumnRenamed("segment", "run").unionByName(_later(runs, "run"))
            .groupBy("doc").agg(F.collect_set("run").alias("cut")).select("doc.*", "cut"))
    cuts = written(cuts, "repeated-runs")
    # Only documents that may have cuts are dealt out for the join; the others stay where they are.
    bits = mark(cuts.select(F.xxhash64("doc_id", "copy").alias("key")))
    maybe = F.arrow_udf(lambda keys: _among(bits, keys), "boolean")(F.xxhash64(F.col("doc_id").cast("long"), copy))
    plain = [c for c in docs.columns if c != "cut_lines"]
    rest = docs.where(~maybe).select(*plain, F.lit(0).alias("cut_lines"))
    d, c = docs.where(maybe).alias("d"), cuts.hint("merge").alias("c")
    joined = d.join(c, (F.col("d.doc_id") == F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.copy")), "left")
    found = joined.select(F.struct("d.*").alias("d"), _cutter(min_words)("d.text", "c.cut").alias("found"))
    return rest.unionByName(found.select(
        *[(F.coalesce("found.text", "d.text") if name == "text" else F.col(f"d.`{name}`")).alias(name) for name in plain],
        "found.cut_lines"))


def _among(bits: np.ndarray, keys: pa.Array) -> pa.Array:
    found = np.zeros(len(keys), bool)
    found[passes(bits, keys.to_numpy().view(np.uint64))] = True
    return pa.array(found)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document, without passages of 50 words or more that an earlier one has."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs)
