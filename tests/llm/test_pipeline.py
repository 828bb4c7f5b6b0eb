"""All stages of the corpus pipeline in a row, on small made-up documents."""

import os

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import _text

# columns that share names with inner ones
DOCS = "doc_id long, text string, lang string, source string, n_chars long, _copy string, row string, copy long"


@pytest.fixture(scope="module", autouse=True)
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")


def _run(spark, rows, root):
    tables = str(root)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(n, 1, 0) for n in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tables}/labels.parquet")
    spark.createDataFrame([(1, _text(500, 12)), (2, None)], "item_id long, text string").write.parquet(
        f"{tables}/benchmark.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tables)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
        docs = corpus_pipeline.saved(result, name.replace(" ", "-"))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    return docs, kept


def test_stages_take_out_what_they_find_and_keep_the_rest(spark, tmp_path):
    texts = {n: _text(n, 80) for n in range(60)}
    texts |= {70: texts[3], 71: None, 72: "", 73: "#@! %% zzqx 0x0x0 " * 40, 74: f"{_text(700, 40)} {_text(500, 12)}"}
    rows = [(n, text, "en", "s", 0, "own", "own", 7) for n, text in texts.items()] + [
        (5, texts[5], "en", "s", 0, "own", "own", 7)]
    packed, kept = _run(spark, rows, tmp_path)
    judged, apart, cut, clean, sequences = kept.values()
    assert not {71, 72, 73} & judged and set(range(60)) <= judged
    assert judged - apart == {70}
    assert cut == apart and cut - clean == {74}
    assert sequences == clean == set(range(60))
    assert packed.where("doc_id = 5 and piece = 0").count() == 1
    assert packed.where("size(ids) <> length").count() == 0


def test_no_documents_give_no_sequences(spark, tmp_path):
    packed, _ = _run(spark, [], tmp_path)
    assert packed.count() == 0
