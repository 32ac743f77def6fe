"""Keyword scoring of free text against weighted term lists.

Two forms give the same scores:

* ``lexicon_score_columns``: for a lexicon known when the plan is built, a
  row-wise sum of ``when(text contains term, weight)``. It needs no join and no
  shuffle and stays in generated code.
* ``lexicon_table_score``: for a lexicon supplied as a table. Terms and texts meet
  in a join on short character grams, so neither side is copied to every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from houndstar.functions.text import as_column

# Longest character grams that key the join with a lexicon.
GRAM_LENGTH = 3


def lexicon_score_columns(text: Column | str, pairs: Sequence[tuple[str, int]]) -> tuple[Column, Column]:
    """(positive, negative) sums of the weights of distinct terms found in the text.

    Each term counts once however often it occurs; NULL text scores 0 and 0.
    """
    lowered = F.lower(as_column(text))
    positive = F.lit(0).cast("bigint")
    negative = F.lit(0).cast("bigint")
    for term, weight in pairs:
        hit = F.when(lowered.contains(F.lit(term.lower())), F.lit(int(weight))).otherwise(F.lit(0)).cast("bigint")
        if weight >= 0:
            positive = positive + hit
        else:
            negative = negative + hit
    return positive, negative


def _term_matches(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(digest, term, weight) for every term that a text (``digest``, ``text``) contains.

    Terms are keyed by their first characters, up to ``GRAM_LENGTH``, and texts
    by all their grams of up to that length. The join on them carries no texts;
    the pairs it proposes are confirmed on the text.
    """
    text, size = F.col("text"), range(1, GRAM_LENGTH + 1)
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)),
                                  lambda at: F.array(*[F.substring(text, at, F.lit(n)) for n in size])))
    keyed = texts.where(text != "").select("digest", F.explode(F.array_distinct(grams)).alias("gram"))
    proposed = keyed.join(lexicon.withColumn("gram", F.substring("term", 1, GRAM_LENGTH)), "gram")
    return proposed.join(texts, "digest").where(text.contains(F.col("term"))).select("digest", "term", "weight")


def lexicon_table_score(rows: DataFrame, row_key: str, text: Column | str, lexicon: DataFrame) -> DataFrame:
    """Scores per row against a (term, weight) table.

    Returns ``row_key, positive_score, negative_score, score`` for every input
    row; rows without a match score 0. Terms are lower-cased and matched as
    literal substrings of the lower-cased text; each distinct term counts once.
    Equal texts are matched once.
    """
    lex = (lexicon.select(F.lower(F.col("term")).alias("term"), F.col("weight").cast("bigint").alias("weight"))
           .where(F.col("term").isNotNull() & (F.col("term") != "")).dropDuplicates(["term"]))
    base = rows.select(F.col(row_key), F.lower(as_column(text)).alias("text")).withColumn("digest", F.sha2("text", 256))
    texts = base.where(F.col("text").isNotNull()).select("digest", "text").dropDuplicates(["digest"])
    weight = F.col("weight")
    sums = _term_matches(texts, lex).groupBy("digest").agg(
        F.sum(F.greatest(weight, F.lit(0))).alias("positive"), F.sum(F.least(weight, F.lit(0))).alias("negative"))
    score = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    out = base.select(F.col(row_key), "digest").join(sums, "digest", "left").select(
        row_key, score("positive").alias("positive_score"), score("negative").alias("negative_score"))
    return out.withColumn("score", F.col("positive_score") + F.col("negative_score"))
