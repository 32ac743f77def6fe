import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from houndstar.llm.bpe import WordEncoder, encode_texts
from tests.llm.helpers import ODD_TEXTS, empty_docs, odd_docs, sample_docs, tokenizer_file

FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(FILE))


@pytest.fixture(scope="module")
def encoder():
    with open(tokenizer_file(FILE), encoding="utf-8") as file:
        return WordEncoder(file.read())


def expected(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("docs_from", [odd_docs, None])
def test_ids_and_round_trip_equal_the_library(spark, data_root, library, docs_from):
    docs = docs_from(spark) if docs_from else sample_docs(spark, data_root)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = encode_texts(docs, tokenizer_file(FILE)).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (bytes(row.ids), row.decoded) == expected(library, texts[row.doc_id]), texts[row.doc_id][:80]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_any_text_equals_the_library(library, encoder, text):
    assert encoder.encode([text])[0] == expected(library, text)


def test_forgetting_words_changes_nothing(encoder, library, monkeypatch):
    monkeypatch.setattr("houndstar.llm.bpe.REMEMBERED_WORDS", 5)
    texts = [t or "" for t in ODD_TEXTS]
    assert encoder.encode(texts) == [expected(library, t) for t in texts]


def test_empty_table(spark):
    assert encode_texts(empty_docs(spark), tokenizer_file(FILE)).count() == 0
