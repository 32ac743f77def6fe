"""Small tables with awkward rows, shared by the tests of the text operators."""

from __future__ import annotations

import os

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: All texts are made up for the tests.
ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "line one\nline one\n\nline two\r\n", "tab\tand no-break em space",
    "Ünïcödé ŒUVRE İstanbul ΣΑΣ", "á é ́x", "▁under▁score ▁", "emoji 👩‍👩‍👧 ok 漢字 かな",
    "<|endoftext|> x<|startoftext|>y <|EndOfText|>", "it's we'll they'd 12345 a1b2!!?? ###", "x" * 5000,
    "\x00nul \x1c sep \x85 nel", "same text twice", "same text twice", "aaaaaaaaaaaaaaaa aaaa aaa", "ﬁ ligature ½ Å",
]


def odd_docs(spark, texts=None):
    texts = ODD_TEXTS if texts is None else texts
    rows = [(i, t, None if i % 3 else "en", "s", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sample_docs(spark, data_root, scale="sf0.001"):
    return spark.read.parquet(os.path.join(data_root, scale, "documents.parquet"))
