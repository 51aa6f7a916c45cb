"""Toxicity of whole texts by a bidirectional recurrent network over words.

Each word enters as an embedding of the word itself, when it is in the learned
vocabulary, and as the mean embedding of its pairs of neighbouring bytes.
Attention pools the states of a window into one logit. A text is read in
overlapping windows and is as toxic as its worst window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm import gru
from coinlake.llm.wordbytes import ALNUM, LOWER, blocks, each_text, group_counts, hashes, join, spans

WINDOW, STRIDE = 40, 30  # words in a window, and from one window's start to the next
_HIDDEN, _WORD, _CHAR, _PAIRS = 8, 8, 4, 1024


class ToxicityModel:
    """Vocabulary (sorted word hashes) and weights."""

    def __init__(self, vocabulary: np.ndarray, weights: dict[str, np.ndarray], shift: float = 0.0):
        self.vocabulary, self.weights, self.shift = vocabulary, weights, shift

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """Toxicity of each text, 0 to 1; the score of no words for a text without any."""
        out = [self._worst(block) for block in blocks(texts)]
        logits = np.concatenate(out) if out else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(logits - self.shift, -50, 50)))

    def _worst(self, texts: list[bytes]) -> np.ndarray:
        worst = np.full(len(texts), -50.0)
        words = _Words(texts, self.vocabulary)
        inputs = self._inputs(words)
        for at, real, owner in words.windows():
            logits = self._logits(inputs, at, real)
            np.maximum.at(worst, owner, logits)
        return worst

    def _inputs(self, words: "_Words") -> tuple[np.ndarray, np.ndarray]:
        """Projections (3 * hidden, word) of all words for both directions."""
        w = self.weights
        edges = np.stack([words.starts, words.ends], 1).ravel()  # sums over words and over what lies between
        sums = np.add.reduceat(w["chars"][words.pairs], edges)[::2] if len(edges) else np.zeros((0, _CHAR), np.float32)
        means = sums / (words.ends - words.starts).astype(np.float32)[:, None]
        x = np.concatenate([w["words"][words.ids], means], axis=1)
        return tuple(np.ascontiguousarray((x @ w[f"w_{way}"] + w[f"b_{way}"]).T) for way in "fb")

    def _logits(self, inputs, at: np.ndarray, real: np.ndarray) -> np.ndarray:
        w = self.weights

        def step(x):
            def of(t):
                g = np.take(x, at[t], axis=1)
                g[:, ~real[t]] = gru.pad_projection(_HIDDEN)[:, None]
                return g
            return of

        both = np.concatenate([gru.run(step(inputs[0]), len(at), w["u_f"]),
                               gru.run(step(inputs[1]), len(at), w["u_b"], backward=True)], axis=1)
        weight = np.matmul(w["a"][None, :], both)[:, 0]
        weight[~real] = -1e9
        weight = np.exp(weight - weight.max(0))
        value = np.matmul(w["v"][None, :], both)[:, 0]
        return (weight * value).sum(0) / weight.sum(0) + w["c"][0]


class _Words:
    """The words of a block of texts: vocabulary numbers and byte pairs."""

    def __init__(self, texts: list[bytes], vocabulary: np.ndarray):
        data, firsts = join(texts)
        data = LOWER[data]
        self.starts, self.ends = spans(data, ALNUM)
        self.hashes = hashes(data, self.starts, self.ends)
        self.counts = group_counts(firsts, self.starts)
        at = np.minimum(np.searchsorted(vocabulary, self.hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == self.hashes if len(vocabulary) else np.zeros(len(at), bool)
        self.ids = np.where(known, at + 1, 0)  # 0: not in the vocabulary
        following = np.append(data[1:], np.uint8(10)).astype(np.int16)
        self.pairs = (data.astype(np.int16) * 31 + following) & (_PAIRS - 1)

    def windows(self, at_once: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Word positions (time, window), which of them are real, and the text of each window."""
        per_text = np.where(self.counts > 0, 1 + np.maximum(0, -(-(self.counts - WINDOW) // STRIDE)), 0)
        owner = np.repeat(np.arange(len(per_text)), per_text)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        start = (np.cumsum(self.counts) - self.counts)[owner] + nth * STRIDE
        left = self.counts[owner] - nth * STRIDE
        order = np.argsort(-np.minimum(left, WINDOW), kind="stable")
        for i in range(0, len(order), at_once):
            some = order[i:i + at_once]
            steps = np.arange(min(WINDOW, int(left[some[0]])))[:, None]
            yield (np.minimum(start[some] + steps, len(self.starts) - 1), steps < left[some], owner[some])


def train(texts: list[str], toxic: list[int], vocabulary_size: int = 8192, rounds: int = 2,
          steps: int = 80, batch: int = 128, seed: int = 7) -> ToxicityModel:
    """Learn from texts labelled as a whole.

    The first round takes every window of a toxic text as toxic; each later one
    only the window that the model finds worst, since most windows of a toxic
    text are harmless. The vocabulary holds the words found in most texts, in
    three at least. With labels of one kind only, every text scores 0 or 1 alike; if
    one kind has no words at all, every text scores 0.
    """
    data = [t.encode() for t in texts]
    labels = np.array(toxic, np.int64)
    seen = Counter()
    for block in blocks(data):
        found = _Words(block, np.zeros(0, np.uint64))
        for h in np.split(found.hashes, np.cumsum(found.counts)[:-1]):
            seen.update(np.unique(h).tolist())
    common = sorted(h for h, n in sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:vocabulary_size] if n >= 3)
    vocabulary = np.array(common, np.uint64)

    rng = np.random.default_rng(seed)
    shape = lambda *s, by=0.2: (rng.standard_normal(s) * by).astype(np.float32)
    w = {"words": shape(len(vocabulary) + 1, _WORD), "chars": shape(_PAIRS, _CHAR),
         "a": shape(2 * _HIDDEN), "v": shape(2 * _HIDDEN), "c": np.zeros(1, np.float32)}
    for way in "fb":
        w |= {f"w_{way}": shape(_WORD + _CHAR, 3 * _HIDDEN, by=0.4), f"b_{way}": np.zeros(3 * _HIDDEN, np.float32),
              f"u_{way}": shape(_HIDDEN, 3 * _HIDDEN)}
    model = ToxicityModel(vocabulary, w)
    if not 0 < labels.sum() < len(labels):
        model.weights["v"][:] = 0
        model.shift = -50.0 if labels.sum() else 50.0
        return model

    words = _Words(data, vocabulary)
    windows = [(at[:, k][real[:, k]], owner[k]) for at, real, owner in words.windows() for k in range(len(owner))]
    owners = np.array([o for _, o in windows], np.int64)
    positive = np.flatnonzero(labels[owners] == 1)
    negative = np.flatnonzero(labels[owners] == 0)
    if not len(positive) or not len(negative):  # no words to learn from
        model.weights["v"][:] = 0
        model.shift = 50.0
        return model
    optimizer = gru.Adam(w, 0.02)
    for nth in range(rounds):
        if nth:
            logits = _window_logits(model, words, windows)
            best = {}
            for k in positive_all:
                if owners[k] not in best or logits[k] > logits[best[owners[k]]]:
                    best[owners[k]] = k
            positive = np.array(sorted(best.values()))
        else:
            positive_all = positive
        for step in range(steps):
            optimizer.rate = 0.02 * (1 - 0.9 * (nth * steps + step) / (rounds * steps))
            some = np.concatenate([rng.choice(positive, batch // 2), rng.choice(negative, batch // 2)])
            _learn(model, words, [windows[k][0] for k in some], np.repeat([1.0, 0.0], batch // 2), optimizer)

    logits = np.full(len(labels), -50.0)
    np.maximum.at(logits, owners, _window_logits(model, words, windows))
    order = np.argsort(logits)
    errors = np.cumsum(labels[order]) + (labels == 0).sum() - np.cumsum(1 - labels[order])
    cut = int(errors.argmin())  # texts up to here are harmless
    least = np.flatnonzero(errors == errors[cut])
    cut = int(least[len(least) // 2])
    model.shift = float((logits[order[cut]] + logits[order[min(cut + 1, len(order) - 1)]]) / 2)
    return model


def _window_logits(model: ToxicityModel, words: _Words, windows: list) -> np.ndarray:
    inputs, out = model._inputs(words), np.empty(len(windows))
    for i in range(0, len(windows), 2048):
        at, real = _padded([x for x, _ in windows[i:i + 2048]])
        out[i:i + 2048] = model._logits(inputs, at, real)
    return out


def _padded(positions: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, positions))
    at, real = np.zeros((steps, len(positions)), np.int64), np.zeros((steps, len(positions)), bool)
    for k, p in enumerate(positions):
        at[:len(p), k], real[:len(p), k] = p, True
    return at, real


def _learn(model: ToxicityModel, words: _Words, positions: list, target: np.ndarray, optimizer: gru.Adam) -> None:
    """One gradient step on a batch of windows."""
    w = model.weights
    at, real = _padded(positions)
    flat = at[real]
    sizes = (words.ends - words.starts)[flat]
    byte_at = np.repeat(words.starts[flat] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    pairs = words.pairs[byte_at]
    means = np.add.reduceat(w["chars"][pairs], np.cumsum(sizes) - sizes) / sizes[:, None]
    e = np.concatenate([w["words"][words.ids[flat]], means], axis=1).astype(np.float32)
    states, kept = [], []
    for way in "fb":
        x = np.broadcast_to(gru.pad_projection(_HIDDEN), (*at.shape, 3 * _HIDDEN)).copy()
        x[real] = e @ w[f"w_{way}"] + w[f"b_{way}"]
        s, k = gru.run_for_training(x, w[f"u_{way}"], way == "b")
        states.append(s)
        kept.append(k)
    both = np.concatenate(states, axis=-1)
    weight = np.where(real, both @ w["a"], -1e9)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    value = both @ w["v"]
    pooled = (weight * value).sum(0)
    d = (1 / (1 + np.exp(-np.clip(pooled + w["c"][0], -50, 50))) - target) / len(target)
    d_value = (weight * d).astype(np.float32)
    d_weight = (weight * (value - pooled) * d).astype(np.float32)
    d_both = d_value[..., None] * w["v"] + d_weight[..., None] * w["a"]
    grads = {"v": np.tensordot(d_value, both, 2), "a": np.tensordot(d_weight, both, 2),
             "c": np.array([d.sum()], np.float32)}
    d_e = 0
    for k, way in enumerate("fb"):
        d_x, grads[f"u_{way}"] = gru.gradients(kept[k], w[f"u_{way}"], d_both[..., k * _HIDDEN:(k + 1) * _HIDDEN])
        d_x = d_x[real]
        grads[f"w_{way}"], grads[f"b_{way}"] = e.T @ d_x, d_x.sum(0)
        d_e = d_e + d_x @ w[f"w_{way}"].T
    grads["words"], grads["chars"] = np.zeros_like(w["words"]), np.zeros_like(w["chars"])
    np.add.at(grads["words"], words.ids[flat], d_e[:, :_WORD])
    np.add.at(grads["chars"], pairs, np.repeat(d_e[:, _WORD:] / sizes[:, None], sizes, axis=0))
    optimizer.step(grads)


def toxicity_column(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: text to its toxicity, 0 to 1. A null text scores as an empty one."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(each_text(column)), pa.float64())

    return score


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 2000,
                    max_chars: int = 12_000) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents, half of them toxic if there are as many.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. The rows are
    chosen by a hash of their id; longer texts than ``max_chars`` and rows with
    a null are left out of the sample.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
    share = lambda kind: known.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows // 2)
    sample = share("toxic = 1").unionByName(share("toxic = 0"))
    rows = (docs.select("doc_id", "text").where(F.char_length("text") <= max_chars)
            .join(F.broadcast(sample), "doc_id").select("text", "toxic").limit(2 * max_rows).collect())
    rows.sort(key=lambda r: (r["text"], r["toxic"]))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    model = train_on_labels(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_column(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
