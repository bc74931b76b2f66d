"""The corpus pipeline from end to end on a few documents with one fault each."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline


def _prose(seed: int, n_words: int = 80) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(map(chr, random.integers(97, 123, random.integers(3, 9)))) for _ in range(n_words))


ITEM = _prose(100, 40)
SECRET = "password = hunter2hunter2"  # Made up for the test.
TEXTS = {
    1: _prose(1), 2: _prose(1), 3: _prose(3), 4: "too short", 5: None, 6: f"{_prose(6)} {ITEM} {_prose(7)}", 7: f"{_prose(8)} {SECRET} {_prose(9)}",
    8: "buy now " * 60,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text, "en", "web", len(text or ""), False) for k, text in TEXTS.items()]
    # The last column carries a name that the quality rules use themselves.
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept boolean").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_or_changes_what_it_should(spark, tables):
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, tables)
        assert docs.columns == before.columns
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{1, 2, 3, 6, 7}, {1, 3, 6, 7}, {1, 3, 7}, {1, 3, 7}]
    redacted = {r.doc_id: r for r in docs.collect()}
    assert "hunter2" not in redacted[7].text and redacted[7].n_chars == len(redacted[7].text)
    assert redacted[3].text == TEXTS[3] and not redacted[3].kept


def test_run_returns_the_tokens_of_what_is_left(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(found) == {1, 3, 7}
    assert all(found[k] == tokenizer.encode(TEXTS[k], add_special_tokens=False).ids for k in (1, 3))
