"""Text counts and the comparison with trusted text, on small invented rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from coinlake.llm import quality

WORDS = ["alder", "birch", "cedar", "elm", "fir", "hazel", "larch", "maple", "oak", "pine", "rowan", "willow"]


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(WORDS, k=2)) for _ in range(n))


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_brute_force(spark):
    rnd = random.Random(5)
    texts = [None, "", " \n\t ", "one", "a b a b a b", "a a a a", "x y z\nx y z\r\nx y z\n\n \n", "Ünï x　y #*$%&|<> ||",
             "z" * 30_000, prose(1, 4000), "p q r s " * 2000]
    texts += ["".join(rnd.choice("ab \n|") for _ in range(rnd.randrange(120))) for _ in range(150)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "nth int, text string")
    rows = df.select("nth", quality.text_counts(F.col("text")).alias("c")).select("nth", "c.*").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: counts(t) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def docs(spark):
    good = [(i, prose(i, 120)) for i in range(60)]
    marked = [(i, " ".join(w + "###" for w in prose(i, 120).split())) for i in range(60, 80)]  # broken text, made up for the test
    return spark.createDataFrame(good + marked + [(80, None), (81, ""), (3, prose(3, 120)), (None, prose(9, 120))],
                                 "doc_id long, text string").withColumns({c: F.lit("x") for c in ("weights", "bucket", "trusted", "n")})


def test_text_unlike_the_trusted_scores_low(spark, docs):
    trusted = spark.range(0, 60, 2).select(F.col("id").alias("doc_id"))
    rows = quality.score_quality(docs, trusted).collect()
    assert len(rows) == 84
    for r in rows:
        assert (r.quality < quality.LEAST_SCORE) == bool(r.text and "#" in r.text)
        assert r.text or r.quality == 0
    assert len({r.quality for r in rows if r.doc_id == 3}) == 1


def test_without_trusted_text_nothing_is_judged(spark, docs):
    none = spark.createDataFrame([], "doc_id long")
    assert {r.quality for r in quality.score_quality(docs, none).collect()} == {0.0}
    assert quality.score_quality(docs.limit(0), none).collect() == []


def test_labelled_documents_are_told_apart(spark, tmp_path):
    rows = [(i, prose(i, 80)) for i in range(40)] + [(i, " | ".join(prose(i, 80).split())) for i in range(40, 60)]
    spark.createDataFrame(rows + [(60, "too short"), (61, "p q r " * 40)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40), 0) for i in range(0, 60, 3)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = quality.document_quality(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.kept for r in found} == {i: i < 40 for i in range(62)}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)
