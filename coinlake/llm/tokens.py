"""Token counts and ids of whole texts, as the tokenizer library gives them.

A text up to a chunk long is encoded at once. A longer one is cut into
overlapping chunks, which Spark spreads over tasks; the counts are spliced at a
word boundary that both chunks show in their overlap.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinlake.llm.storage import written


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a .json file, without truncation and padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# How byte-level tokenizers split text before merging.
_SPLIT = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s""")


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write a byte as its printable Latin-1 character, others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def _merger(spec: dict) -> tiktoken.Encoding | None:
    """A faster encoder with the same ids, for a plain byte-level tokenizer whose ids follow its merges."""
    model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
    vocabulary = {t: i for t, i in model["vocab"].items() if i not in {x["id"] for x in added}}
    if (model["type"] != "BPE" or model.get("dropout") or spec["normalizer"] or split.get("type") != "ByteLevel"
            or not split.get("use_regex", True) or split.get("add_prefix_space")
            or any(x["lstrip"] or x["rstrip"] or x["single_word"] or " " in x["content"] for x in added)
            or any(vocabulary.get("".join(m if isinstance(m, list) else m.split(" "))) != 256 + i
                   for i, m in enumerate(model["merges"]))):
        return None
    byte = _byte_of_char()
    ranks = {bytes(byte[c] for c in t): i for t, i in vocabulary.items()}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={x["content"]: x["id"] for x in added})


class Encoder:
    """Encodes texts to ids, as unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as f:
            self.merger = _merger(json.load(f))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Read when a text needs it; it holds more memory than the merger, in every Python worker."""
        return load_tokenizer(self.path)

    def encode(self, text: str) -> np.ndarray:
        if self.merger:
            try:
                return self.merger.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
            except ValueError:  # a very long run of white space
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and Python worker."""
    return Encoder(path)


def _strings(column: pa.Array) -> Iterator[str]:
    for text in column:
        yield text.as_py() or ""


def count_column(path: str) -> Callable[[Column], Column]:
    """A column function: text to its number of tokens; a null text has none."""
    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        encode = encoder(path).encode
        return pa.array([len(encode(t)) for t in _strings(column)], pa.int64())

    return count


_CHUNKS = "doc_id long, copy long, nth long, start long, last boolean, piece string"
_ENDS = "struct<at:long,tokens:long>"


def _cut(chunk: int, overlap: int):
    """Overlapping chunks of each text, one row each."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, copy, text in zip(frame["doc_id"], frame["copy"], frame["text"]):
                for nth, start in enumerate(range(0, len(text), chunk)):
                    last = start + chunk >= len(text)
                    piece = text[start:start + chunk + overlap]
                    yield pd.DataFrame({"doc_id": [doc_id], "copy": [copy], "nth": [nth], "start": [start],
                                        "last": [last], "piece": [piece]})
    return cut


def _encode_chunks(path: str, chunk: int, overlap: int):
    """Tokens of each chunk, and the word boundaries in the overlaps with its neighbours.

    A boundary is the position where a word starts and the tokens of the chunk
    before it. From a word boundary of the whole text on, encoding depends only
    on what follows. The chunk's own start need not be one; nor are its last
    words certain, since they, or a special token, may go on behind its end.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        special = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                e = tokenizer.encode(row.piece, add_special_tokens=False)
                words, offsets = e.word_ids, e.offsets
                edges = [(row.start + offsets[i][0], i) for i in range(1, len(words))
                         if words[i] != words[i - 1] or words[i] is None]
                sure = row.start + len(row.piece) - special
                head = [x for x in edges if x[0] < row.start + overlap]
                tail = [x for x in edges if row.start + chunk <= x[0] <= sure]
                rows.append((row.doc_id, row.copy, row.nth, row.last, len(words), head, tail))
            yield pd.DataFrame(rows, columns=["doc_id", "copy", "nth", "last", "tokens", "head", "tail"])
    return encode


def count_long_texts(docs: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """Tokens of texts that are longer than a chunk: (doc_id, copy, n_tokens).

    ``docs`` has doc_id, copy (which tells rows of one id apart) and text.
    Where two neighbouring chunks show no common boundary, the text is cut anew
    with an overlap, and a chunk, of four times the length.
    """
    total = None
    while True:
        chunks = docs.mapInPandas(_cut(chunk, overlap), _CHUNKS)
        n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        encoded = (chunks.repartition(n_tasks, "doc_id", "copy", "nth")
                   .mapInPandas(_encode_chunks(path, chunk, overlap),
                                f"doc_id long, copy long, nth long, last boolean, tokens long, "
                                f"head array<{_ENDS}>, tail array<{_ENDS}>"))
        along = Window.partitionBy("doc_id", "copy").orderBy("nth")
        # Common boundaries as (position, tokens before it here, tokens before it in the next chunk).
        pairs = F.expr("""
            flatten(transform(tail, a -> transform(filter(next_head, b -> b.at = a.at),
                b -> struct(a.at AS at, a.tokens AS here, b.tokens AS there))))""")
        spliced = (encoded.withColumn("next_head", F.lead("head").over(along))
                   .withColumn("splice", F.when(~F.col("last"), F.try_element_at(pairs, F.lit(1))))
                   .withColumn("skipped", F.coalesce(F.lag("splice.there").over(along), F.lit(0)))
                   .withColumn("kept", F.when(F.col("last"), F.col("tokens")).otherwise(F.col("splice.here"))))
        counted = written(spliced.groupBy("doc_id", "copy").agg(
            F.sum(F.col("kept") - F.col("skipped")).alias("n_tokens"),
            F.bool_or(F.col("kept").isNull()).alias("failed")), "long-text-tokens")
        done = counted.where("NOT failed").drop("failed")
        total = done if total is None else total.unionByName(done)
        failed = counted.where("failed").select("doc_id", "copy")
        if failed.isEmpty():
            return total
        docs = docs.join(failed, ["doc_id", "copy"], "left_semi")
        chunk, overlap = 4 * chunk, 4 * overlap


def count_tokens(docs: DataFrame, path: str, chunk: int = 65_536, overlap: int = 1_024) -> DataFrame:
    """Tokens of every row: (doc_id, n_bytes, n_tokens).

    ``docs`` has an integer doc_id and text; other columns are not read. A null
    or empty text has no bytes and no tokens. Rows that share an id are counted
    each by itself; equal rows get equal counts. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    is_long = F.char_length("text") > chunk
    short = rows.where(~is_long).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                        count_column(path)("text").alias("n_tokens"))
    # Rows equal in id and text count once and are joined back to each of them.
    key = [F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.xxhash64("text", "doc_id").alias("copy")]
    long_rows = rows.where(is_long)
    counted = count_long_texts(long_rows.select(*key, "text").dropDuplicates(["doc_id", "copy"]), path, chunk, overlap)
    long = (long_rows.select(F.col("doc_id").alias("id"), *key, F.octet_length("text").cast("long").alias("n_bytes"))
            .join(counted, ["doc_id", "copy"]).select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens"))
    return short.unionByName(long)


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return count_tokens(docs, tokenizer).withColumn("over_limit", F.col("n_tokens") > 512)
