import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from houndstar.llm.personal_data import (KINDS, Span, choose_spans, exact_spans, find_personal_data, learn_trees, luhn, redact)
from tests.llm.helpers import empty_docs, odd_docs

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def plain_search(text):
    out = [Span("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [Span("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m.group().split("."))) <= 255]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [c for c in m.group() if c in "0123456789"]
        if 12 <= len(digits) <= 19 and luhn("".join(digits)):
            out.append(Span("card", *m.span()))
    out += [Span("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c in "0123456789" for c in m.group()) <= 15]
    return sorted(out, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="ab.@-+%0123456789 ()\né", max_size=40))
def test_exact_spans_equal_a_plain_search(text):
    assert exact_spans(text) == plain_search(text)


def test_long_texts_take_time_in_proportion(spark):
    trees = learn_trees(made_up_docs(spark))
    # Invented texts of a million characters and more that once took hours.
    texts = ["7" * 1_000_000, "1." * 500_000, "1 " * 500_000, "+1(" * 400_000, "a" * 1_000_000 + "@", "a@b." * 300_000, "ann1@mail.example.com 212-555-0100 " * 30_000,
             "x (at) " * 150_000, "n" * 100_000 + "7 (at) mail.example.com"]
    for text in texts:
        began = time.monotonic()
        exact, spans = choose_spans(text, trees)
        assert time.monotonic() - began < 60
        assert set(exact) <= set(spans)
    assert spans == [Span("email", 0, len(texts[-1]))]


def test_card_check_sum():
    assert luhn("4539578763621486") and not luhn("4539578763621487")


def made_up_docs(spark):
    """Texts with invented addresses, phone numbers and version numbers."""
    rng, texts = random.Random(2), []
    for i in range(400):
        n = lambda k: "".join(rng.choices("0123456789", k=k))
        texts.append([f"call +1 ({n(3)}) 555-{n(4)} now", f"release 2.{n(2)}.{n(3)} of {n(4)}", f"write to ann{n(2)}@mail{n(1)}.example.com today",
                      f"serial {n(3)} {n(3)} {n(4)} {n(4)} end"][i % 4])
    return odd_docs(spark, texts)


def test_trees_keep_exact_spans_and_add_alike_ones(spark):
    trees = learn_trees(made_up_docs(spark))
    assert trees.score([0.0] * 15) >= 0
    text = "call +1 (212) 555-0100 or write to bob42@mail3.example.com"
    exact, spans = choose_spans(text, trees)
    assert set(exact) <= set(spans) and {s.kind for s in exact} == {"phone", "email"}
    assert choose_spans("release 2.34.567 of 2019", trees)[1] == []


def test_trees_add_personal_data_in_looser_forms(spark):
    trees = learn_trees(made_up_docs(spark))
    # Invented addresses and numbers.
    for text, value in [("call (212) 555-0100 now", "(212) 555-0100"), ("call 212-555-0100 now", "212-555-0100"),
                        ("write to jane (at) example.com today", "jane (at) example.com"), ("write to jane[at]example[dot]org. Then wait", "jane[at]example[dot]org")]:
        exact, spans = choose_spans(text, trees)
        assert exact == [] and [text[s.start:s.end] for s in spans] == [value]
    for text in ["we looked at it. Then we left", "built on 2019-05-12 at noon", "serial 123 456 7890 1234 end", "write at example.com today"]:
        assert choose_spans(text, trees)[1] == []


def test_redaction(spark):
    docs = odd_docs(spark, ["a b@c.de f", None, "", "1.2.3.4 and +12 345 678 901"]).withColumnRenamed("source", "spans")
    got = {r["row"]["doc_id"]: r["redacted"] for r in find_personal_data(docs).collect()}
    assert got == {0: "a <EMAIL> f", 1: None, 2: "", 3: "<IP> and <PHONE>"}
    assert redact("abcdef", [Span("ip", 1, 4), Span("card", 2, 5)]) == "a<IP>f"


def test_odd_and_empty_tables(spark):
    assert find_personal_data(odd_docs(spark)).count() > 10
    assert learn_trees(empty_docs(spark)) is None
    assert find_personal_data(empty_docs(spark)).count() == 0
