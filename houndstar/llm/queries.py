"""Queries that run each corpus operator over the whole ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from houndstar.llm import (bpe, chat_format, decontamination, hard_negatives, lexical_search, markov_model, personal_data as private, quality, secret_scan, sharding, suffix_dedup,
                           token_counts)
from houndstar.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements of every document and whether the prose policy keeps it."""
    ledger = quality.rule_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("prose-2").alias("kept"), "failures")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place after a uniform shuffle into eight shards of equal row counts."""
    dealt = sharding.shuffle_to_shards(read_table(spark, data_dir, "documents"), shards=8)
    text = F.coalesce("row.text", F.lit(""))
    return dealt.select("row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text that they decode to."""
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, by place and digest, with the score that the forest gave them."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "start", "length", "known_format", "score", F.sha2("value", 256).alias("value_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier strings of 100 bytes, and a digest of the rest."""
    cut = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learning from six sevenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scores = markov_model.score_texts(read_table(spark, data_dir, "documents"), learn=~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         F.col("unigram_score").alias("base_score"), "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or rewritten."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans by kind, start and end."""
    docs = read_table(spark, data_dir, "documents")
    found = private.find_personal_data(docs, private.learn_trees(docs))
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("row.doc_id", *[count(kind) for kind in private.KINDS], F.sha2(joined("exact"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read back from its formatted text."""
    back = chat_format.read_conversations(chat_format.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their words."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of a table of labelled vectors."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
