"""Language of whole texts by a bidirectional recurrent network over their bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm import gru
from coinlake.llm.wordbytes import LOWER, blocks, join, utf8
from coinlake.operators.common import checked_broadcast

UNDETERMINED = "und"
WINDOW = 128  # bytes read in one run; a text is cut into consecutive runs
_PAD = 256
_HIDDEN = 8


class LanguageModel:
    """Weights: a projection per byte and direction, recurrent weights, and an output layer."""

    def __init__(self, languages: list[str], weights: dict[str, np.ndarray]):
        self.languages, self.weights = languages, weights

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """For each text, the mean over all its positions of the language probabilities."""
        out = np.full((len(texts), len(self.languages)), 1 / max(1, len(self.languages)))
        done = 0
        for block in blocks(texts, 1 << 19):
            sums, sizes = np.zeros((len(block), len(self.languages))), np.fromiter(map(len, block), np.int64)
            for ids, owner in _windows(block):
                labels = self._positions(ids)
                labels *= (ids != _PAD)[:, None, :]
                for k, p in enumerate(labels.sum(0)):
                    sums[:, k] += np.bincount(owner, p, len(block))
            some = sizes > 0
            out[done:done + len(block)][some] = sums[some] / sizes[some, None]
            done += len(block)
        return out

    def _positions(self, ids: np.ndarray) -> np.ndarray:
        """Language probabilities of every position (time, language, window)."""
        w, steps = self.weights, len(ids)
        x_f, x_b = np.ascontiguousarray(w["x_f"].T), np.ascontiguousarray(w["x_b"].T)
        forward = gru.run(lambda t: np.take(x_f, ids[t], axis=1), steps, w["u_f"])
        back = gru.run(lambda t: np.take(x_b, ids[t], axis=1), steps, w["u_b"], backward=True)
        v_f, v_b = w["v"][:_HIDDEN].T.copy(), w["v"][_HIDDEN:].T.copy()
        logits = np.matmul(v_f, forward)
        logits += np.matmul(v_b, back)
        logits += w["c"][:, None]
        logits -= logits.max(1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(1, keepdims=True)
        return logits


def _windows(texts: list[bytes], at_once: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte ids (time, window) of all texts, padded, with the text each window is from."""
    data, firsts = join(texts)
    data = LOWER[data]
    sizes = np.fromiter(map(len, texts), np.int64)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, left = firsts[owner] + nth * WINDOW, sizes[owner] - nth * WINDOW
    order = np.argsort(-np.minimum(left, WINDOW), kind="stable")
    steps = np.arange(WINDOW)[:, None]
    for i in range(0, len(order), at_once):
        some = order[i:i + at_once]
        most = int(min(WINDOW, left[some[0]]))
        at = starts[some] + steps[:most]
        ids = data[np.minimum(at, len(data) - 1)].astype(np.int16)
        ids[steps[:most] >= left[some]] = _PAD
        yield ids, owner[some]


def train(texts: list[str], labels: list[str], steps: int = 300, batch: int = 128,
          seed: int = 7) -> LanguageModel:
    """Learn to label every byte of a text with the text's language.

    Each step takes one window from each of ``batch`` random texts, all
    languages alike often. Without texts the model knows no language.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    shape = lambda *s, by=0.3: (rng.standard_normal(s) * by).astype(np.float32)
    w = {"x_f": shape(_PAD + 1, 3 * _HIDDEN), "x_b": shape(_PAD + 1, 3 * _HIDDEN),
         "u_f": shape(_HIDDEN, 3 * _HIDDEN), "u_b": shape(_HIDDEN, 3 * _HIDDEN),
         "v": shape(2 * _HIDDEN, len(languages)), "c": np.zeros(len(languages), np.float32)}
    model = LanguageModel(languages, w)
    pad = gru.pad_projection(_HIDDEN)
    w["x_f"][_PAD] = w["x_b"][_PAD] = pad
    rows = [(LOWER[np.frombuffer(t.encode(), np.uint8)], languages.index(x)) for t, x in zip(texts, labels) if t]
    by_language = [[r for r in rows if r[1] == k] for k in range(len(languages))]
    by_language = [r for r in by_language if r]
    if len(by_language) < 2:
        return model
    optimizer, length = gru.Adam(w, 0.02), 64
    for step in range(steps):
        optimizer.rate = 0.02 * (1 - 0.9 * step / steps)
        ids, target = np.full((length, batch), _PAD, np.int16), np.empty(batch, np.int64)
        for b in range(batch):
            group = by_language[b % len(by_language)]
            text, target[b] = group[rng.integers(len(group))]
            at = rng.integers(max(1, len(text) - length + 1))
            piece = text[at:at + length]
            ids[:len(piece), b] = piece
        forward, kept_f = gru.run_for_training(w["x_f"][ids], w["u_f"])
        back, kept_b = gru.run_for_training(w["x_b"][ids], w["u_b"], backward=True)
        both = np.concatenate([forward, back], axis=-1)
        p = both @ w["v"] + w["c"]
        p = np.exp(p - p.max(-1, keepdims=True))
        p /= p.sum(-1, keepdims=True)
        real = (ids != _PAD)[:, :, None]
        d = (p - np.eye(len(languages), dtype=np.float32)[target]) * real / real.sum()
        d_both = d @ w["v"].T
        grads = {"v": np.tensordot(both, d, ((0, 1), (0, 1))), "c": d.sum((0, 1))}
        for way, kept, part in (("f", kept_f, d_both[..., :_HIDDEN]), ("b", kept_b, d_both[..., _HIDDEN:])):
            d_x, grads[f"u_{way}"] = gru.gradients(kept, w[f"u_{way}"], part)
            grads[f"x_{way}"] = np.zeros_like(w[f"x_{way}"])
            np.add.at(grads[f"x_{way}"], ids, d_x)
            grads[f"x_{way}"][_PAD] = 0
        optimizer.step(grads)
    return model


def language_column(model: LanguageModel) -> Callable[[Column], Column]:
    """A column function: text to struct(lang, score).

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text when the model knows no language. The score is the pooled probability.
    """
    @F.arrow_udf("struct<lang string, score double>")
    def predict(column: pa.Array) -> pa.Array:
        texts = utf8(column)
        lang = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if model.languages and texts:
            p = model.probabilities(texts)
            known = np.fromiter((_has_letter(t) for t in texts), bool, len(texts))
            lang[known] = np.array(model.languages, object)[p.argmax(1)][known]
            score[known] = np.clip(p.max(1), 0, 1)[known]
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    return predict


_ASCII_OTHER = bytes(b for b in range(128) if not chr(b).isalpha())


def _has_letter(text: bytes) -> bool:
    rest = text[:256].translate(None, _ASCII_OTHER) or text.translate(None, _ASCII_OTHER)
    return bool(rest) and (rest[0] < 128 or any(map(str.isalpha, rest.decode(errors="ignore")))
                           or not rest.isascii() and any(map(str.isalpha, text.decode(errors="ignore"))))


def labelled_sample(docs: DataFrame, rows: int, max_chars: int = 20_000) -> list:
    """About ``rows`` labelled texts for training, and never more than twice as many.

    ``docs`` has doc_id, text and label. Every label gets an equal part, or all its
    rows if it has fewer, so that rare ones are learned too. A hash of the id picks the rows, so only
    their texts reach the driver; texts of over ``max_chars`` characters are left out.
    """
    usable = docs.where(F.col("text").isNotNull() & F.col("label").isNotNull()
                        & (F.char_length("text") <= max_chars))
    counts = usable.groupBy("label").count()
    part = rows / max(1, counts.count())
    picked = usable.join(checked_broadcast(counts), "label").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) <= F.lit(part * (1 << 40)) / F.col("count"))
    return sorted(picked.select("text", "label").limit(2 * rows).collect())


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    Rows whose checksum of the id leaves 1 when divided by 3 are held out of
    training. The model is fitted on about 3,000 of the other rows.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    sample = labelled_sample(docs.where(~held_out).select("doc_id", "text", F.col("lang").alias("label")), 3000)
    model = train([r["text"] for r in sample], [r["label"] for r in sample])
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        language_column(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
