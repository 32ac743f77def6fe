"""Token counts of documents without tokenising any of them as a whole."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from houndstar.llm.postings import word_sums

#: A run of spaces and what follows it up to the next space; the tokenizer writes a space as U+2581.
PRE_TOKEN = "[ ▁]+[^ ▁]*"
CONTEXT_TOKENS = 4096


def _load(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _check_splittable(model: bytes) -> None:
    """Refuse a model whose pieces could span two pre-tokens."""
    processor = _load(model)
    if any("▁" in processor.id_to_piece(i).lstrip("▁") for i in range(processor.get_piece_size())):
        raise ValueError("the model has pieces that span words; its counts can't be taken word by word")
    if processor.encode("a  b ", out_type=str) == processor.encode("a b", out_type=str):
        raise ValueError("the model drops spaces; its counts can't be taken word by word")


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text",
                 context_tokens: int = CONTEXT_TOKENS) -> DataFrame:
    """Tokens of every text under a sentencepiece BPE model.

    Each distinct pre-token is encoded once, where all its occurrences meet;
    a document's count is the sum of its pre-token frequencies times their
    piece counts. Merges never cross a pre-token, so the sums are the library's
    own counts. Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``
    (more tokens than ``context_tokens``), one row per input row; null and empty
    texts have 0 tokens, and an empty table gives an empty result.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    _check_splittable(model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def pieces(words: list[str], _) -> list[np.ndarray]:
        processor = _load(shared.value)
        counts = np.empty(len(words))
        for start in range(0, len(words), 20_000):
            # The processor puts a space before each text, which stands for the pre-token's first one.
            encoded = processor.encode([w[1:] for w in words[start:start + 20_000]], num_threads=1)
            counts[start:start + len(encoded)] = [len(ids) for ids in encoded]
        # A lone space, at the end of a text, has nothing after the one that is put there.
        counts[[i for i, w in enumerate(words) if len(w) == 1]] = len(processor.encode("a ")) - len(processor.encode("a"))
        return [counts]

    sums = word_sums(docs, id_column, text_column, pattern=PRE_TOKEN, prefix=" ", weigh=pieces, columns=1)
    tokens = F.col("sum_0").cast("long")
    return sums.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > context_tokens).alias("over_limit"))
