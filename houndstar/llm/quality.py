"""Quality rules for documents: measured once, stored as bits, judged by versioned policies.

A ledger row holds a document's measurements and one bit per failed rule.
Changing which rules count needs no second look at the texts: a policy is a
mask over the bits, and what each rule contributes to a policy is a bitwise
aggregation of the ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"

#: Abuse in English, German, French and Spanish: names that demean a person, and words of contempt. Many have harmless
#: uses too, so a rule on them should ask for several. Words that only name a group, a body part or an act are left out.
ABUSE = tuple("""
arsehole asshole bastard bitch clown cretin cunt degenerate dickhead dimwit douchebag dumbass fool fuckwit halfwit idiot imbecile jerk
loser lowlife moron nitwit prick retard scum scumbag slut twat vermin wanker whore
contemptible despicable disgusting dumb filth garbage pathetic repulsive stupid trash vile worthless
abschaum arschloch depp dummkopf hurensohn missgeburt schlampe schwachkopf trottel versager vollidiot wichser
abruti bouffon connard connasse crétin débile enculé imbécile minable ordure salaud salope
cabrón escoria estúpida estúpido gilipollas idiota imbécil payaso pendejo puta
""".split())


def _word_pattern(words: tuple[str, ...]) -> str:
    """Whole words, plural or not, branching on the first letter so that most words of a text fail at once."""
    branches = [f"{first}(?:{'|'.join(w[1:] for w in sorted(words) if w[0] == first)})" for first in sorted({w[0] for w in words})]
    return rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(branches)})(?:e?[sn])?(?![\p{{L}}\p{{N}}])"


#: Rules in the order of their bits. Each gets the struct of measurements and says whether the document fails.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "exclamations": lambda m: 10 * m.n_exclamations > m.n_words,
    "repeated_lines": lambda m: 10 * m.n_dup_lines > 3 * m.n_lines,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
    "long_words": lambda m: m.word_chars > 20 * m.n_words,
    "abuse": lambda m: (m.n_abuse > 1) & (200 * m.n_abuse > m.n_words),
}

#: The rules that each policy version applies. A published version keeps its rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "prose-1": ("few_words", "repeated_words", "symbols", "exclamations", "repeated_lines", "short_words", "long_words"),
    "prose-2": ("few_words", "repeated_words", "symbols", "exclamations", "repeated_lines", "short_words", "long_words", "abuse"),
}


def policy_mask(policy: str) -> int:
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def _measure(docs: DataFrame, text: Column) -> DataFrame:
    """Struct ``row`` (the input row) and struct ``m`` with the measurements."""
    text = F.coalesce(text, F.lit(""))
    df = docs.select(F.struct("*").alias("row"), text.alias("text"))
    df = df.select("row", "text", F.array_remove(F.split("text", _SPACE + "+"), "").alias("words"),
                   F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_CHARACTER)).alias("lines"))
    word = lambda i: F.get("words", i)
    df = df.withColumn("windows", F.when(F.size("words") > 2, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))))
    # Only texts with a repeated window need the windows in order of their hash, where equal ones are neighbours.
    df = df.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    beside = lambda x, k: (F.get("ordered", k - 1)["h"] == x["h"]) | (F.get("ordered", k + 1)["h"] == x["h"])
    repeated = F.filter("ordered", lambda x, k: F.coalesce(beside(x, k), F.when(k == 0, F.get("ordered", k + 1)["h"] == x["h"]),
                                                           F.get("ordered", k - 1)["h"] == x["h"]))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    # The one-row explode computes the measurements once: without it, filters on them would repeat the work.
    return df.select("row", F.explode(F.array(F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(F.regexp_count("text", F.lit("[#*$%&|<>]"))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        count(F.when(F.col("ordered").isNotNull(), F.size(covered))).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        count(F.regexp_count("text", F.lit("!"))).alias("n_exclamations"),
        count(F.regexp_count(F.lower("text"), F.lit(_word_pattern(ABUSE)))).alias("n_abuse"),
    ))).alias("m"))


def rule_ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Measure every text and note which rules it fails.

    Returns ``row`` (struct: the input row), ``m`` (struct of measurements)
    and ``failures`` (long; bit k is set when rule k of ``RULES`` fails). Words
    are runs of characters other than ASCII white space. Null and empty texts
    have no words and fail ``few_words``. Repeated three-word windows are found
    by 64-bit hash.
    """
    measured = _measure(docs, F.col(text_column))
    bits = [F.when(rule(F.col("m")), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]))


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy rejects: ``rule``, ``rejected`` and ``rejected_alone``.

    ``rejected_alone`` counts the documents that the policy would keep without
    the rule. An empty ledger gives zeros.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy_mask(policy)))
    counts = []
    for bit, rule in enumerate(RULES):
        if rule in POLICIES[policy]:
            counts.append(F.struct(F.lit(rule).alias("rule"), F.count_if(failed.bitwiseAND(F.lit(1 << bit)) != 0).alias("rejected"),
                                   F.count_if(failed == F.lit(1 << bit)).alias("rejected_alone")))
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def keep_good(docs: DataFrame, policy: str = "prose-1", text_column: str = "text") -> DataFrame:
    """The documents that the policy accepts, with their columns as they were."""
    return rule_ledger(docs, text_column).filter(passes(policy)).select("row.*")
