"""Aligned tokens against a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from coinlake.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = (os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"))
TEXTS = [None, "", " ", "The trees are tall, and the river is wide.", "a<|endoftext|> <s> <0x41> b", "ünï çødé \t\n\r x", "▁ marked",
         "  two  spaces  " * 40, "ééé漢字🙂", "\x00\x01", "The trees are tall, and the river is wide.", "unfathomably " * 700,
         "x" * 9000, "1234567 8,9", "the river"]


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    at, out = 0, []
    for piece in pieces:
        out.append((at, at + len(piece)))
        at += len(piece)
    return out


def brute(rows: list) -> tuple[list, Counter]:
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    plain = [x for x in range(256) if 33 <= x < 127 or 161 <= x < 173 or x >= 174]
    byte = {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    found, counts = [], Counter()
    for doc_id, text in rows:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        first = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]]
        second = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(ids[1], map(b.id_to_piece, ids[1]))]
        if text and not b"".join(first) == b"".join(second) == b" " + text.encode():
            ids, first, second = ([], []), [], []
        x, y = spans(first), spans(second)
        links = [(ids[0][i], ids[1][j]) for i, (s, e) in enumerate(x) for j, (t, f) in enumerate(y) if s < f and t < e] if len(x) < 3000 else None
        if links is None:  # too many for comparing all: walk along both
            links, i, j = [], 0, 0
            while i < len(x):
                links.append((ids[0][i], ids[1][j]))
                i, j = i + (x[i][1] <= y[j][1]), j + (y[j][1] <= x[i][1])
        ends = sorted({e for _, e in x} & {e for _, e in y})
        groups = [(",".join(str(k) for k, (s, e) in zip(ids[0], x) if lo < e <= hi), ",".join(str(k) for k, (s, e) in zip(ids[1], y) if lo < e <= hi))
                  for lo, hi in zip([0, *ends], ends)]
        text = ";".join("|".join(g) for g in groups)
        found.append([doc_id, len(x), len(y), len(groups), links, hashlib.sha256(text.encode()).hexdigest() if text else ""])
        counts.update(links)
    return found, counts


@pytest.fixture(scope="module")
def expected():
    found, counts = brute([*enumerate(TEXTS), (3, "again the river"), (None, "the tree")])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = [(d, a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), s) for d, a, b, g, links, s in found]
    return sorted(rows, key=str), {(a, b, n, n == most[b]) for (a, b), n in counts.items()}


@pytest.mark.parametrize("block, piece", [(alignment.BLOCK_BYTES, alignment.PIECE_CHARS), (60, 20)])
def test_alignment_equals_brute_force(spark, expected, monkeypatch, block, piece):
    rows = [*enumerate(TEXTS), (3, "again the river"), (None, "the tree")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("block", "n_a", "pairs", "code")})
    one = alignment.tokenizers(*FILES)
    monkeypatch.setattr(alignment, "PIECE_CHARS", piece)
    for text in TEXTS:
        if text:
            assert one.second(text).tolist() == one.b.encode(text)
    aligned, pairs = alignment.align_tokenizers(docs.repartition(3), *FILES, block_bytes=block)
    assert sorted(map(tuple, aligned.collect()), key=str) == expected[0]
    assert {tuple(r) for r in pairs.collect()} == expected[1]


def test_long_white_space_and_empty_tables(spark):
    docs = spark.createDataFrame([("a", " " * 1_000_000 + "word")], "doc_id string, text string")
    assert alignment.align_tokenizers(docs, *FILES)[0].first().n_a > 0
    assert alignment.align_tokenizers(docs.limit(0), *FILES)[0].collect() == []
