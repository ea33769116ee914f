"""Personal data against the plain patterns, and patterns learned from made-up sentences. No number or address here is real."""

import hashlib
import random
import re

import pytest

from tallybook.llm import personal_data as pd
from tallybook.llm import queries


def plain(text):
    """The exact rules by plain regular expressions."""
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m[0])]


def test_seeds_equal_plain_patterns():
    made = random.Random(5)
    parts = ["a@b.c", "@", ".", "-", "+", " ", "x", "1", "255", "0256", "12.3.4.5", "4111 1111 1111 1111", "+1 (23) 456-7890", "é", "%", "(", "x.y@z-w.q9", "\n", "0000000000000"]
    for _ in range(20000):
        text = "".join(made.choices(parts, k=made.randrange(12)))
        assert pd.seeds(text) == plain(text), text


@pytest.mark.parametrize("text", ["1" * 300000, "a" * 300000 + "@", "@" * 300000, "1." * 150000, "+" * 300000, "+1" + "(" * 300000, "x1" * 200000])
def test_long_runs_are_read_once(text):
    known = pd.seeds(text)
    assert pd.others(text, known) is not None


def test_patterns_reach_unseen_identifiers(spark):
    made = random.Random(2)

    def number():
        return f"{made.randrange(200, 999)}-{made.randrange(10**6, 10**7)}"

    rows = [f"Please call me at +1 {number()} today" for _ in range(40)]
    shared = [number() for _ in range(20)]
    rows += [f"Please call me at {n} today" for n in shared[:3]]
    # Only identifiers that the first pattern made known lead to the second one.
    rows += [f"Please call me at {n} today" for n in shared] + [f"my mobile: {n} ok" for n in shared] + ["my mobile: 555-0001234 ok"]
    rows += [f"order number {made.randrange(10**6, 10**7)} left" for _ in range(60)] + ["call me at noon", "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, spans string")
    learned = pd.learn_patterns(docs, min_confidence=0.6)
    found = {r["doc_id"]: [(s["kind"], rows[r["doc_id"]][s["start"] : s["end"]], s["learned"]) for s in r["spans"]]
             for r in pd.find_personal_data(docs, learned).collect()}
    assert len(found) == len(rows)
    assert found[40] == [("phone", shared[0], True)]
    assert found[len(rows) - 64] == [("phone", "555-0001234", True)]
    assert all(not found[i] for i, t in enumerate(rows) if not t or "order" in t or "noon" in t)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pd.find_personal_data(docs, pd.learn_patterns(docs)).collect() == []


def test_counts_and_digest_of_all_documents(spark, scratch_dir):
    texts = ["a@b.c and 1.2.3.4, a@b.c", None, "", "+1 (23) 456-7890"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.personal_data_spans(spark, scratch_dir).collect()}
    for i, text in enumerate(texts):
        spans = ",".join(f"{k}:{a}:{b}" for k, a, b in plain(text or ""))
        assert (found[i]["spans"], found[i]["base_sha256"]) == (spans, hashlib.sha256(spans.encode()).hexdigest())
    assert [found[0][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [2, 1, 0, 0]
