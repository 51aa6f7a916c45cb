"""Quality of whole texts: counts of words, symbols and repeats, and a comparison with trusted text.

Words and marks of a text, alone and in pairs, are hashed into buckets. Text like
the trusted documents uses buckets that are more frequent there than in the whole
corpus; the mean logarithm of that ratio is the text's score.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
PRIOR = 5
# The mean logarithm below which a text is unlike the trusted documents.
LEAST_SCORE = -0.1
# Trusted documents that the target is counted from; of more, an even share is taken by id.
TARGET_DOCUMENTS = 100_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that the text holds more than once.

    Most texts hold none, which a set of the hashes tells. In the others, runs are
    sorted by half of their hash, packed with their place into one number; only
    those that then equal a neighbour are compared by the whole hash.
    """
    half = F.lit(-1 << 31)

    def equal_to_neighbour(ranked: Column, key: Callable[[Column], Column]) -> Column:
        return F.filter(ranked, lambda x, i: (key(x) == key(F.get(ranked, i - 1))) | (key(x) == key(F.get(ranked, i + 1))))

    def starts(hashes: Column) -> Column:
        packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(half).bitwiseOR(i.cast("long"))))
        alike = F.transform(_let(packed, lambda x: equal_to_neighbour(x, lambda h: h.bitwiseAND(half))),
                            lambda x: x.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
        runs = F.sort_array(F.transform(alike, lambda i: F.struct(F.get(hashes, i).alias("h"), i.alias("i"))))
        return F.sort_array(F.transform(_let(runs, lambda x: equal_to_neighbour(x, lambda run: run.h)), lambda x: x.i))

    def count(hashes: Column) -> Column:
        none = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("i"))
        total = F.aggregate(starts(hashes), none, lambda done, i: F.struct(
            (done.n + F.least(F.lit(3), i - done.i)).alias("n"), i.alias("i")), lambda done: done.n)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total).otherwise(0)

    runs = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    return _let(runs, count)


def text_counts(text: Column) -> Column:
    """Word, symbol and repeat counts of a text, a struct of longs; a null text counts as empty.

    n_words and word_chars: what stands between ASCII white space, and its code
    points. n_symbols: characters of ``#*$%&|<>``. n_dup_lines: lines with a word
    that equal an earlier line. n_repeat_words: words in runs of three that the
    text holds more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(pieces: Column) -> Column:  # white space is what lies between the pieces
        return _let(F.filter(pieces, lambda w: w != ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.char_length(text) - F.size(pieces) + 1).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words")))

    return _let(F.split(text, r"[\x20\x09-\x0D]"), count)


def _hashes(text: Column) -> Column:
    """A hash of every word and every run of marks."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))
    return F.transform(found, lambda x: F.xxhash64(x))


def _pairs(hashes: Column) -> Column:
    """A hash of every two neighbours."""
    return F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), F.slice(hashes, 2, 1 << 30),
                      lambda a, b: F.shiftrightunsigned(a, 1).bitwiseXOR(b))


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row: weights, an array with the log ratio of trusted to all text for each bucket.

    ``docs`` has doc_id and text, ``trusted`` the doc_id of trusted documents. All
    documents are counted, and both sides get ``PRIOR`` more in each bucket, in
    proportion to their size. Without a trusted document with text all weights are 0.
    """
    n_trusted = trusted.count()
    if n_trusted > TARGET_DOCUMENTS:
        share = int(TARGET_DOCUMENTS / n_trusted * (1 << 30))
        trusted = trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    ids = F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted")).dropDuplicates(["doc_id"]))

    found = (docs.select("doc_id", "text").join(ids, "doc_id", "left")
             .select("trusted", F.explode(_let(_hashes(F.col("text")), lambda h: F.concat(h, _pairs(h)))).alias("hash"))
             .select("trusted", F.col("hash").bitwiseAND(F.lit(buckets - 1)).cast("int").alias("bucket")))
    counts = found.groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    full = every.join(counts, "bucket", "left").fillna(0)
    row = full.agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"),
                   F.sort_array(F.collect_list(F.struct("bucket", "n", "n_trusted"))).alias("counts"))
    # What the bucket would hold if trusted text were like the rest. Few rows say little, so both get a prior.
    expected = lambda c: c.n / F.greatest("n", F.lit(1)) * F.col("n_trusted")
    return row.select(F.transform("counts", lambda c: F.log((c.n_trusted + PRIOR) / (expected(c) + PRIOR))).alias("weights"))


def score_quality(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with a column quality: the mean weight of a text's buckets, 0 without any.

    Above 0 a text is more like the trusted documents than the corpus is as a whole.
    """
    weights = bucket_weights(docs, trusted, buckets)
    both = docs.withColumn("_weights", weights.scalar())
    weight = lambda hashes: F.aggregate(hashes, F.lit(0.0), lambda total, h: total + F.get(
        F.col("_weights"), h.bitwiseAND(F.lit(buckets - 1)).cast("int")))
    total = _let(_hashes(F.col("text")), lambda h: (weight(h) + weight(_pairs(h))) / F.greatest(2 * F.size(h) - 1, F.lit(1)))
    return both.withColumn("quality", total).drop("_weights")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document and whether it is kept.

    A document goes if it has fewer than 50 words, if over half of its words lie in
    repeated runs, or if its score is below ``LEAST_SCORE``. Documents labelled as
    good are the trusted ones. An empty table gives no rows.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (score_quality(docs, labels.where("quality = 1").select("doc_id"))
            .select("doc_id", text_counts(F.col("text")).alias("counts"), "quality")
            .select("doc_id", "counts.*", "quality")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & (F.col("quality") >= LEAST_SCORE)).alias("kept"),
                    F.col("quality").alias("score")))
