"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tallybook.llm.phrases import collocations


def by_brute_force(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        covered = Counter()
        for phrase, a in found.items():
            if a >= min_count:
                for size in range(2, len(phrase)):
                    for i in range(len(phrase) - size + 1):
                        covered[phrase[i : i + size]] = max(covered[phrase[i : i + size]], a)
        scored = []
        for phrase, a in found.items():
            if a >= min_count and len(phrase) > 1 and 100 * covered[phrase] < 80 * a:
                score, _, l, r = min((2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def _rows(n):
    made = random.Random(3)
    words = ["a", "the", "The", "new", "york", "city", "é", "ÉTÉ", "x\x01y", "of"] + [f"w{i}" for i in range(30)]
    weights = [9, 20, 9, 5, 5, 5, 3, 3, 3, 9] + [1] * 30
    for _ in range(n):
        text = ""
        for _ in range(made.randrange(60)):
            text += made.choice(["new york city", "", "", "one of the"]) + " " + made.choices(words, weights)[0] + made.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "  "])
        yield text, made.choice(["en", "en", "fr", None, "und"])
    yield from [(None, "en"), ("", "de"), (" .,", "de"), ("very " * 5000, "en"), ("lone", "it")]


@pytest.mark.parametrize(("group", "top"), [(1 << 22, 2000), (40, 7)])
def test_equals_plain_counting(spark, group, top):
    rows = list(_rows(400))
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    found = collocations(df, min_count=5, top=top, group_suffixes=group)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == by_brute_force(rows, 5, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
