"""The stages from raw documents to packed sequences, on small rows with planted cases."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from coinlake.llm import leaks, packing, repeats, tokens, toxicity
from tests.llm.test_operators import TOKENIZER, prose

QUESTION = "A farmer has 12 rows of 7 trees each and sells half of all the apples at the market"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    near = prose(100, 400).split()
    for k in (50, 200, 351):
        near[k] = "changed"
    texts = {i: prose(i, 120) for i in range(40)} | {i: prose(i, 60) + " vile scum vile rot " * 4 for i in range(40, 80)}  # toxic words made up for the test
    texts |= {100: prose(100, 400), 101: " ".join(near), 102: prose(100, 400), 103: prose(103, 90) + " " + QUESTION, 104: "",
              105: None, 106: prose(106, 30) + "\n" + " ".join(prose(100, 400).split()[:60]) + "\n" + prose(107, 80)}
    rows = [(i, t, "en", "s", len(t) if t is not None else None) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 40)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    every = {r.doc_id for r in docs.collect()}
    ids = lambda df: {r.doc_id for r in df.collect()}
    stage = dict(corpus_pipeline.STAGES)
    assert every - ids(stage["toxicity"](spark, docs, tables)) == set(range(40, 80))
    cut = stage["repeated_passages"](spark, docs, tables)
    assert cut.columns == docs.columns and every - ids(cut) == {101, 102}
    assert {r.doc_id: r.text for r in cut.collect()}[106] == prose(106, 30) + "\n" + prose(107, 80)
    assert every - ids(stage["near_duplicates"](spark, docs, tables)) == {101, 102}
    assert every - ids(stage["benchmark_leaks"](spark, docs, tables)) == {103}


def test_nothing_of_a_near_copy_is_packed(spark, tables):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    assert packed == set(range(40)) | {100, 104, 105, 106}


def test_very_long_white_space_is_packed(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "word")], "doc_id long, text string")
    pieces = packing.pack_documents(docs, TOKENIZER, keep_ids=False).collect()
    assert sum(p.length for p in pieces) == pieces[0].doc_tokens > 1000


def test_toxicity_without_words():
    for texts in (["", " "], ["", "word here"], ["word here", ""]):
        assert max(toxicity.train(texts, [1, 0]).scores([b"word here", b""])) < 0.5


def test_short_questions_and_runs_that_do_not_touch(spark):
    first, second = prose(1, 8), prose(2, 8)
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, f"{first} {prose(3, 20)} {second}"), (3, "Why so?")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "He asked: what is the capital of France? Nobody knew."), (2, "What is the capital of it all?"),
                                  (3, f"{first} {prose(4, 20)} {second}"), (4, "why so?")], "doc_id long, text string")
    assert [tuple(r) for r in leaks.find_leaks(docs, items).collect()] == [(1, 1, 6, 6, 0)]


def test_memory_does_not_follow_the_number_of_texts_in_a_batch():
    batch = pa.RecordBatch.from_pydict({"text": [prose(i % 50, 150) for i in range(30_000)]})
    tracemalloc.start()
    try:
        for _ in repeats._anchor_rows(50)(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes
    finally:
        tracemalloc.stop()


def test_usual_texts_need_no_second_tokenizer_in_memory():
    encoder = tokens.Encoder(TOKENIZER)
    usual = encoder.encode("A few words.\n").tolist()
    assert "tokenizer" not in vars(encoder)
    assert usual == encoder.tokenizer.encode("A few words.\n", add_special_tokens=False).ids
