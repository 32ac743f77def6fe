import re
from collections import Counter

import pytest

from houndstar.llm.quality import POLICIES, RULES, ablation, keep_good, passes, policy_mask, rule_ledger
from tests.llm.helpers import empty_docs, odd_docs, sample_docs


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in (i, i + 1, i + 2)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


MADE_UP = ["a b c a b c", "a b c d a b c", "a a a a", "a b", "a b c", "x y z\nx y z\n \n\nx y z", "one two three " * 30,
           "\x1f odd \x85 space", "| | | a b c | | | a b c"]


@pytest.mark.parametrize("source", ["odd", "made_up", "sample"])
def test_measurements_equal_a_plain_count(spark, data_root, source):
    docs = {"odd": lambda: odd_docs(spark), "made_up": lambda: odd_docs(spark, MADE_UP),
            "sample": lambda: sample_docs(spark, data_root)}[source]()
    for r in rule_ledger(docs.withColumnRenamed("lang", "words")).collect():
        m = r["m"]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == measured(r["row"]["text"])


def test_policies_and_ablation_agree_with_the_ledger(spark, data_root):
    ledger = rule_ledger(sample_docs(spark, data_root, "sf0.01")).select("failures").cache()
    failures = [r.failures for r in ledger.collect()]
    for policy in POLICIES:
        mask = policy_mask(policy)
        assert ledger.filter(passes(policy)).count() == sum(f & mask == 0 for f in failures)
        for r in ablation(ledger, policy).collect():
            bit = 1 << list(RULES).index(r.rule)
            assert (r.rejected, r.rejected_alone) == (sum(bool(f & bit) for f in failures), sum(f & mask == bit for f in failures))


def test_good_prose_stays_and_junk_goes(spark, data_root):
    docs = sample_docs(spark, data_root, "sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    long_enough = "size(split(text, ' ')) > 60"
    kept = keep_good(docs).select("doc_id").withColumnRenamed("doc_id", "kept")
    judged = docs.filter(long_enough).join(labels, "doc_id").join(kept, docs.doc_id == kept.kept, "left")
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg({"*": "count", "kept": "count"})
              .selectExpr("quality", "`count(kept)` / `count(1)` share").collect()}
    assert shares[1] > 0.97 and shares[0] < 0.05


def test_abusive_texts_go_and_single_strong_words_stay(spark):
    # Invented texts.
    plain = " ".join(f"word{i}" for i in range(80))
    docs = odd_docs(spark, [plain + " You idiot, you are SCUM!", plain + " what a stupid mistake", plain + " trashcan idiotic", plain])
    assert {r.doc_id for r in keep_good(docs, "prose-2").collect()} == {1, 2, 3}
    assert keep_good(docs, "prose-1").count() == 4


def test_kept_documents_have_their_columns(spark):
    docs = odd_docs(spark)
    assert keep_good(docs).schema == docs.schema
    assert keep_good(empty_docs(spark)).count() == 0
