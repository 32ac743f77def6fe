import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from houndstar.llm import postings
from houndstar.llm.token_counts import count_tokens
from tests.llm.helpers import empty_docs, odd_docs, sample_docs, tokenizer_file

MODEL = "piece_bpe_32k.model"


def assert_counts(docs):
    processor = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    want = sorted((r.doc_id, len((r.text or "").encode()), len(processor.encode(r.text or "")))
                  for r in docs.select("doc_id", "text").collect())
    got = count_tokens(docs, tokenizer_file(MODEL), context_tokens=100).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)


def test_odd_texts_count_as_the_library_counts(spark):
    assert_counts(odd_docs(spark).withColumn("words", F.lit(1)).withColumn("part", F.lit(2)))


def test_sample_counts_as_the_library_counts(spark, data_root):
    assert_counts(sample_docs(spark, data_root))


def test_texts_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(postings, "BLOCK_CHARS", 10)
    pack = postings._packer(postings.re.escape("a"), "", None, False, 4, None)
    assert pack  # the packer is built in this process, where the smaller block holds
    words, counts = postings._words_of("aa b aa c aa", postings.re.compile("[^ ]+"), "")
    assert dict(zip(words, counts)) == {"aa": 3, "b": 1, "c": 1}


def test_repeated_and_null_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "one"), (5, "one two three")], "doc_id long, text string")
    got = count_tokens(docs, tokenizer_file(MODEL)).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 5, 5]


def test_empty_table(spark):
    assert count_tokens(empty_docs(spark), tokenizer_file(MODEL)).count() == 0


def test_wrong_model_path_is_an_error(spark):
    with pytest.raises(OSError):
        count_tokens(odd_docs(spark), tokenizer_file("missing.model"))
