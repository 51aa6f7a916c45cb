"""Benchmark questions in training documents, also with other names and numbers.

Texts become templates: numbers, names and units are replaced by placeholders.
Windows of template words are joined by hash with those of the benchmark. A run
of matching windows counts if its placeholders can be filled consistently: the
same value in the question always stands for the same value in the document.
Windows of the words themselves find what was copied as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.llm.bitfilter import mark, passes
from coinlake.llm.storage import written
from coinlake.llm.wordbytes import ALNUM, LOWER, blocks, each_text, hashes, join, mix, spans

WINDOW = 8  # template words in a window
MIN_SHORT = 4  # words of the shortest question that is searched
MIN_WORDS = 13  # words in a run that make a leak, or the whole question if it is shorter
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))

# Units of measure and money that follow a number.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "miles", "mg", "g", "kg", "tons", "pounds",
         "ounces", "ml", "l", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months",
         "years", "percent", "dollars", "cents", "euros", "mph", "kmh", "degrees")

_UNIT_HASHES = np.sort(np.concatenate([
    hashes(d := np.frombuffer(u.encode(), np.uint8), np.array([0]), np.array([len(d)])) for u in UNITS]))


def templates(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Per word of all texts: its hash in each of three templates, its own hash, and the text it is from.

    A word that starts with a digit is a number, with its decimals and thousands. A word that starts with a
    capital is a name unless a sentence starts with it: a text, a line, or what
    follows a full stop, question or exclamation mark or colon. A unit stands
    behind a number. Any other word stays, in lower case. In the second template
    a sentence may start with a name, so any capital makes one. The third keeps
    every word.
    """
    data, firsts = join(texts)
    starts, ends = spans(data, ALNUM)
    digit = (data >= 48) & (data <= 57)
    goes_on = ((starts[1:] == ends[:-1] + 1) & np.isin(data[ends[:-1]], list(b".,")) & digit[starts[1:]]
               & digit[starts[:-1]] & digit[ends[:-1] - 1])
    starts, ends = starts[np.append(True, ~goes_on)[:len(starts)]], ends[np.append(~goes_on, True)[:len(ends)]]
    own = hashes(LOWER[data], starts, ends)
    owner = np.searchsorted(firsts, starts, side="right") - 1
    kind = own.copy()
    initial = data[starts]
    number = (initial >= 48) & (initial <= 57)
    capital = (initial >= 65) & (initial <= 90)
    opens = np.zeros(256, bool)
    opens[list(b".!?:\n")] = True
    marks = np.zeros(len(data) + 1, np.int64)
    np.cumsum(opens[data], out=marks[1:])
    gap_start = np.append(0, ends[:-1]) if len(ends) else ends
    name = capital & (marks[starts] == marks[gap_start]) & (np.arange(len(starts)) > 0)
    unit = np.isin(own, _UNIT_HASHES) & np.append(False, number[:-1])[:len(own)]
    kind[number], kind[name], kind[unit] = _NUMBER, _NAME, _UNIT
    return [kind, np.where(capital, _NAME, kind), own], own, owner


def template_windows(texts: list[bytes], window: int) -> Iterator[tuple]:
    """For each template: hash, text, word number in the text and first word of each window.

    Windows of which more than half are placeholders say too little and are left out.
    """
    kinds, own, owner = templates(texts)
    n = max(0, len(own) - window + 1)
    first_word = np.searchsorted(owner, np.arange(len(texts)))
    for nth, kind in enumerate(kinds):
        total, slots = np.full(n, nth, np.uint64), np.zeros(n, np.int64)
        for k in range(window):
            part = kind[k:k + n]
            total = total * np.uint64(0x9E3779B97F4A7C15) + part
            slots += part <= _UNIT
        at = np.flatnonzero((owner[:n] == owner[window - 1:window - 1 + n]) & (2 * slots <= window))
        yield mix(total[at]), owner[at], at - first_word[owner[at]], at, kind, own


def whole_windows(texts: list[bytes], widths: list[int], exact: bool) -> Iterator[tuple]:
    """Hash, text, word number and width of every run of so many words; if ``exact``, only of texts with no more."""
    if not widths:
        return
    _, own, owner = templates(texts)
    first_word = np.searchsorted(owner, np.arange(len(texts) + 1))
    for width in widths:
        n = max(0, len(own) - width + 1)
        total = np.full(n, 16 + width, np.uint64)
        for k in range(width):
            total = total * np.uint64(0x9E3779B97F4A7C15) + own[k:k + n]
        at = np.flatnonzero(owner[:n] == owner[width - 1:width - 1 + n])
        if exact:
            at = at[np.diff(first_word)[owner[at]] == width]
        yield mix(total[at]), owner[at], at - first_word[owner[at]], width


_WINDOWS = "hash long, at int, slots array<long>, verbatim boolean, width int"


def _window_rows(window: int, id_col: str, widths: list[int], bits: np.ndarray | None = None):
    """Windows as rows, with the values in their placeholders; those not in ``bits`` are left out.

    Questions too short for a window are one of their own, as wide as they are;
    documents are searched for all ``widths`` of these.
    """
    names = [id_col, "hash", "at", "slots", "verbatim", "width"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in blocks(each_text(batch.column("text"))):
                for found, owner, word, at, kind, own in template_windows(texts, window):
                    if bits is not None:
                        some = passes(bits, found)
                        found, owner, word, at = found[some], owner[some], word[some], at[some]
                    values = [own[i:i + window][kind[i:i + window] <= _UNIT].view(np.int64) for i in at.tolist()]
                    ids = batch.column(id_col).take(pa.array(owner + done))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(found.view(np.int64)), pa.array(word.astype(np.int32)),
                         pa.array(values, pa.list_(pa.int64())), pa.array(np.full(len(at), kind is own)),
                         pa.array(np.full(len(at), window, np.int32))], names)
                for found, owner, word, width in whole_windows(texts, widths, exact=bits is None):
                    some = np.arange(len(found)) if bits is None else passes(bits, found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(id_col).take(pa.array(owner[some] + done)), pa.array(found[some].view(np.int64)),
                         pa.array(word[some].astype(np.int32)), pa.array([[]] * len(some), pa.list_(pa.int64())),
                         pa.array(np.full(len(some), True)), pa.array(np.full(len(some), width, np.int32))], names)
                done += len(texts)
    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents that hold a benchmark question: one row per document and question.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are not read. A leak is a run of at least ``min_words`` template words, or
    the whole question if it is shorter, with consistent placeholder values.
    Returns (doc_id, item_id, words, item_words, changed): the longest run, the
    length of the question, and how many different placeholder values were
    changed. Questions of fewer than ``window`` words are found as they are; null and
    empty texts and questions of fewer than ``MIN_SHORT`` words match nothing; rows that share a doc_id are reported together, and a null
    doc_id or item_id never is. Empty tables give no rows.
    """
    id_type = lambda df, c: dict(df.dtypes)[c]
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    asked = written(items.mapInArrow(_window_rows(window, "item_id", list(range(MIN_SHORT, window))),
                                     f"item_id {id_type(items, 'item_id')}, {_WINDOWS}"), "benchmark-windows")
    bits = mark(asked.select("hash"))
    widths = sorted(r[0] for r in asked.where(F.col("width") < window).select("width").distinct().collect())
    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    seen = rows.mapInArrow(_window_rows(window, "doc_id", widths, bits), f"doc_id {id_type(rows, 'doc_id')}, {_WINDOWS}")
    sizes = asked.groupBy("item_id").agg(F.max(F.col("at") + F.col("width")).alias("item_words"))
    met = (seen.select("doc_id", "hash", F.col("at").alias("doc_at"), F.col("slots").alias("doc_slots")).join(asked, "hash")
           .withColumn("shift", F.col("doc_at") - F.col("at")))
    # A run ends where the next window doesn't touch the one before it.
    along = Window.partitionBy("doc_id", "item_id", "shift", "verbatim", "width").orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(along) > F.col("width"), F.lit(False)).cast("int")
    runs = (met.withColumn("opens", opens).withColumn("run", F.sum("opens").over(along))
            .groupBy("doc_id", "item_id", "shift", "verbatim", "width", "run").agg(
                (F.max("at") - F.min("at") + F.col("width")).alias("words"),
                F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("slots", "doc_slots")))).alias("filled")))
    consistent = F.size("filled") == F.size(F.array_distinct("filled.slots"))
    changed = F.size(F.filter("filled", lambda x: x["slots"] != x["doc_slots"]))
    return (runs.join(sizes, "item_id")
            .where(consistent & (F.col("words") >= F.least(F.lit(min_words), F.col("item_words"))))
            .groupBy("doc_id", "item_id").agg(
                F.max_by(F.struct("words", "item_words", changed.alias("changed")), F.col("words")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark question found in a document."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"),
                      spark.read.parquet(f"{tables}/benchmark.parquet"))
