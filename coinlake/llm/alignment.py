"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers cut the same bytes. Where both end a token, a group ends. Most groups
hold one token of each with the same bytes; a table of such pairs by first id,
made once from the vocabularies, lets them be counted in one vector for each task. Only the
other groups' pairs are shuffled, and of those each block of documents sends every
pair once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coinlake.llm.storage import written
from coinlake.llm.tokens import _byte_of_char, encoder

BLOCK_BYTES = 2 << 20  # texts are aligned in blocks of about this size to bound memory
PIECE_CHARS = 1 << 20  # longer texts reach the piece tokenizer in parts of about this size

_COUNTS = "n_a long, n_b long, n_groups long, n_links long"


def _piece_bytes(piece: str) -> bytes:
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and ``same``: by id of the first, the id of the second with its bytes, or -1."""

    def __init__(self, byte_level: str, pieces: str):
        self.a = encoder(byte_level)
        self.a.tokenizer.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        byte, n = _byte_of_char(), self.a.tokenizer.get_vocab_size()
        self.a_bytes = [bytes(byte.get(c, 63) for c in self.a.tokenizer.id_to_token(i)) for i in range(n)]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [_piece_bytes(x) for x in names]
        ids = {x: i for i, x in reversed(list(enumerate(self.b_bytes))) if not self.b.is_byte(i) and not self.b.is_control(i)}
        self.same = np.array([ids.get(x, -1) for x in self.a_bytes], np.int64)
        self.sizes = [np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes)]
        # Ids as text, followed by what stands behind them inside and at the end of their part of a group.
        self.names = [np.array([b"%d%s" % (i, end) for end in ends for i in range(len(x))], object)
                      for x, ends in ((self.a_bytes, (b",", b"|")), (self.b_bytes, (b",", b";")))]
        # Where no piece goes on behind a space, a text can be cut in front of any single one.
        self.cuts = not any("▁" in x.lstrip("▁") for x in names)

    def first(self, text: str) -> np.ndarray:
        """Ids of the byte-level tokenizer; special tokens' strings are plain text."""
        if self.a.merger:
            try:
                return self.a.merger.encode_to_numpy(text, allowed_special=set(), disallowed_special=()).astype(np.int64)
            except ValueError:  # a very long run of white space
                pass
        return np.array(self.a.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)

    def second(self, text: str) -> np.ndarray:
        """Ids of the piece tokenizer, which puts a space in front."""
        parts, at = [], 0
        while self.cuts and len(text) - at > PIECE_CHARS:
            cut = re.compile(r"(?<=[^ ▁]) (?=[^ ▁])").search(text, at + PIECE_CHARS)
            if not cut:
                break
            parts.append(self.b.encode(text[at:cut.start()]))
            at = cut.end()
        parts.append(self.b.encode(text[at:]))
        return np.concatenate([np.array(x, np.int64) for x in parts])

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both for a space and the text; none if either doesn't give back its bytes."""
        none = np.empty(0, np.int64)
        if not text:
            return none, none
        a, b = self.first(" " + text), self.second(text)
        data = b" " + text.encode()
        whole = all(b"".join(map(table.__getitem__, ids.tolist())) == data
                    for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        return (a, b) if whole else (none, none)


@lru_cache(maxsize=2)
def tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    """Both tokenizers, once for each Python worker."""
    return Tokenizers(byte_level, pieces)


def _counted(owner: np.ndarray, values: np.ndarray, n: int) -> tuple[pa.Array, pa.Array]:
    """For each of ``n`` owners, its distinct values and how often it has them, as lists."""
    width = int(values.max(initial=0)) + 1
    found, times = np.unique(owner * width + values, return_counts=True)
    ends = np.searchsorted(found, np.arange(n + 1) * width).astype(np.int32)
    return (pa.ListArray.from_arrays(ends, (found % width).astype(np.int32)),
            pa.ListArray.from_arrays(ends, times.astype(np.int32)))


def _align(both: Tokenizers, tokens: list[tuple[np.ndarray, np.ndarray]], regular: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
    """Groups and links of a block of texts, laid end to end.

    Adds the links of one-to-one groups with equal bytes to ``regular``, by first
    id. Returns columns by text, and the other links' distinct pairs with their counts.
    """
    a, b = (np.concatenate([x[k] for x in tokens]) for k in (0, 1))
    n_a, n_b = (np.array([len(x[k]) for x in tokens]) for k in (0, 1))
    ends_a, ends_b = np.cumsum(both.sizes[0][a]), np.cumsum(both.sizes[1][b])
    size = int(ends_a[-1]) + 1 if len(a) else 1
    is_a, is_b = np.zeros(size, bool), np.zeros(size, bool)
    is_a[ends_a] = is_b[ends_b] = True
    group_ends, link_ends = np.flatnonzero(is_a & is_b), np.flatnonzero(is_a | is_b)
    text_ends = np.append(0, ends_a)[np.cumsum(n_a)]
    group_a, group_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
    of_group_a, of_group_b = (np.bincount(x, minlength=len(group_ends)) for x in (group_a, group_b))

    # Between two neighbouring ends lies one link: the tokens of both that cover it.
    link_a, link_b = np.searchsorted(ends_a, link_ends), np.searchsorted(ends_b, link_ends)
    owner = np.searchsorted(text_ends, link_ends)
    plain = (of_group_a == 1)[group_a[link_a]] & (of_group_b == 1)[group_a[link_a]] & (both.same[a[link_a]] == b[link_b])
    regular += np.bincount(a[link_a[plain]], minlength=len(regular))
    pairs, code, times = np.unique(a[link_a[~plain]] * len(both.b_bytes) + b[link_b[~plain]],
                                   return_inverse=True, return_counts=True)

    # Every group is written as its first ids, then its second ones.
    text = np.empty(len(a) + len(b), object)
    at_a = np.arange(len(a)) + np.append(0, np.cumsum(of_group_b))[group_a]
    at_b = np.arange(len(b)) + np.cumsum(of_group_a)[group_b]
    last = lambda group: np.append(group[1:] != group[:-1], True)[:len(group)]
    text[at_a] = both.names[0][a + len(both.a_bytes) * last(group_a)]
    text[at_b] = both.names[1][b + len(both.b_bytes) * last(group_b)]
    ends = np.cumsum(n_a + n_b)
    shas = [hashlib.sha256(b"".join(text[end - n:end])[:-1]).hexdigest() if n else "" for end, n in zip(ends, n_a + n_b)]

    per_text = lambda ends: np.bincount(np.searchsorted(text_ends, ends), minlength=len(tokens))
    ids, id_times = _counted(owner[plain], a[link_a[plain]], len(tokens))
    codes, code_times = _counted(owner[~plain], code, len(tokens))
    columns = {"n_a": n_a, "n_b": n_b, "n_groups": per_text(group_ends), "n_links": per_text(link_ends), "groups_sha256": shas,
               "ids": ids, "id_times": id_times, "codes": codes, "code_times": code_times}
    return columns, pairs, times


_PAIRS = "array<struct<a:int,b:int,n:long>>"


def _aligned_blocks(byte_level: str, pieces: str, id_type: pa.DataType, block_bytes: int):
    """One row for each document, one with the irregular pairs of each block, one with the regular ones of the task."""
    pair_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))
    schema = pa.schema([("doc_id", id_type), ("block", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                        ("groups_sha256", pa.string()), *[(c, pa.list_(pa.int32())) for c in ("ids", "id_times", "codes", "code_times")],
                        ("pairs", pair_type)])

    def rows(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.nulls(n, field.type) if field.name not in columns else columns[field.name]
            if isinstance(columns[field.name], pa.Array) else pa.array(columns[field.name], field.type) for field in schema], schema=schema)

    def pair_row(block: int, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        values = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(n, pa.int64())], ["a", "b", "n"])
        return rows(1, block=[block], pairs=pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), values))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(byte_level, pieces)
        regular = np.zeros(len(both.a_bytes), np.int64)
        block = TaskContext.get().partitionId() << 32

        def flush(ids: list, tokens: list) -> Iterator[pa.RecordBatch]:
            columns, pairs, times = _align(both, tokens, regular)
            yield rows(len(ids), doc_id=ids, block=np.full(len(ids), block), **columns)
            yield pair_row(block, pairs // len(both.b_bytes), pairs % len(both.b_bytes), times)

        ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py()
                if ids and size + len(text or "") > block_bytes:
                    yield from flush(ids, tokens)
                    ids, tokens, size, block = [], [], 0, block + 1
                ids.append(doc_id.as_py())
                tokens.append(both.encode(text))
                size += len(text or "")
        if ids:
            yield from flush(ids, tokens)
            found = np.flatnonzero(regular)
            yield pair_row(-1, found, both.same[found], regular[found])

    return align


def _sums(lists: pa.Array, times: pa.Array, counts: np.ndarray, best: np.ndarray) -> list[np.ndarray]:
    """For each list of places in ``counts``: links that are best, and the sum of counts, over all links."""
    ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
    at, n = (np.asarray(x.flatten(), np.int64) for x in (lists, times))
    totals = [np.append(0, np.cumsum(n * x[at])) for x in (best.astype(np.int64), counts)]
    return [x[ends[1:]] - x[ends[:-1]] for x in totals]


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str,
                     block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every text: one row for each document, and the counts of all pairs.

    ``docs`` has doc_id and text; other columns are not read. ``byte_level`` is a
    byte-level tokenizer's .json file, ``pieces`` a piece tokenizer's .model file. Texts
    that are null, empty, or not given back byte by byte have no tokens. A link is a
    token of each that share a byte.

    Documents: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair
    is the most frequent of its second id, ties included), count_sum (the corpus-wide
    counts of all links' pairs), groups_sha256 (of the ids by group; '' without tokens).
    Pairs: a, b, n, best. An empty table gives no rows in either.
    """
    spark = docs.sparkSession
    id_type = dict(docs.dtypes)["doc_id"]
    arrow_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    lists = ", ".join(f"{c} array<int>" for c in ("ids", "id_times", "codes", "code_times"))
    rows = written(docs.select("doc_id", "text").mapInArrow(
        _aligned_blocks(byte_level, pieces, arrow_id, block_bytes),
        f"doc_id {id_type}, block long, {_COUNTS}, groups_sha256 string, {lists}, pairs {_PAIRS}"), "aligned")
    found = rows.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("code", "pair"))
    counts = found.groupBy("pair.a", "pair.b").agg(F.sum("pair.n").alias("n"))
    counts = written(counts, "pair-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # one row for each id of the second vocabulary at most
    pairs = counts.join(F.broadcast(most), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))

    # Regular pairs: as many as the first vocabulary has ids, so each task gets them all.
    both = tokenizers(byte_level, pieces)
    same = spark.createDataFrame([(i, int(b)) for i, b in enumerate(both.same) if b >= 0], "a int, b int")
    regular_n, regular_best = np.zeros(len(both.same), np.int64), np.zeros(len(both.same), bool)
    for row in pairs.join(F.broadcast(same), ["a", "b"]).collect():
        regular_n[row["a"]], regular_best[row["a"]] = row["n"], row["best"]

    @F.arrow_udf("struct<best long, total long>")
    def regular_sums(ids: pa.Array, times: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in _sums(ids, times, regular_n, regular_best)], ["best", "total"])

    def add_irregular(docs: pa.Table, known: pa.Table) -> pa.Table:
        docs, known = docs.combine_chunks(), known.sort_by("code")
        codes, times = (docs[c].combine_chunks() for c in ("codes", "code_times"))
        best, total = _sums(codes, times, known["n"].to_numpy(), known["best"].to_numpy().astype(bool))
        sums = docs["regular"].combine_chunks()
        return pa.table({c: docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")} | {
            "n_best": sums.field("best").to_numpy() + best, "count_sum": sums.field("total").to_numpy() + total,
            "groups_sha256": docs["groups_sha256"]})

    texts = rows.where("pairs IS NULL").select(
        "doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "codes", "code_times",
        regular_sums("ids", "id_times").alias("regular"))
    known = (found.where("block >= 0").select("block", "code", "pair.a", "pair.b").join(pairs, ["a", "b"])
             .select(F.col("block").alias("of_block"), "code", "n", "best"))
    aligned = texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
        add_irregular, f"doc_id {id_type}, {_COUNTS}, n_best long, count_sum long, groups_sha256 string")
    return aligned, pairs


def document_alignment(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Every document's tokens by a byte-level and a piece tokenizer, aligned. An empty table gives no rows."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[0]
