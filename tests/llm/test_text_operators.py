"""Operators on documents against plain Python versions, over small made-up texts with odd rows."""

import collections
import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from tallybook.llm import decontamination, near_duplicates, quality_classifier, quality_rules, repeated_passages, sentencepiece, toxicity
from tallybook.llm.storage import stored

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdeéß") for _ in range(RANDOM.randint(1, 7))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choice(VOCABULARY) for _ in range(n))


def made_up_texts():
    """Copies, near copies, shared passages, very short and very long texts, blanks and NULL."""
    base = [prose(n) for n in (60, 200, 35, 9, 4, 1, 3000)]
    passage = prose(20)
    texts = [*base, base[0], base[0].upper(), None, "", " \n\t ", passage, "x" * 300, "x" * 300 + "y"]
    for text in base[:3]:
        for _ in range(8):
            words = text.split(" ")
            for _ in range(RANDOM.randint(1, 4)):
                words[RANDOM.randrange(len(words))] = RANDOM.choice(VOCABULARY)
            texts.append(" ".join(words))
    texts += [prose(30) + " " + passage + "\n" + prose(10) for _ in range(6)]
    return list(enumerate(texts, start=3))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """Columns named like the operators' own outputs must not matter."""
    rows = [(i, t, "en" if i % 3 else None, i) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("rule", [near_duplicates.Similarity(), near_duplicates.Similarity(block_docs=4, known_shingles=4096, most_matches=3)])
def test_near_duplicates(docs, no_docs, rule):
    sets = {i: shingles(t) for i, t in TEXTS}
    root, links = {i: i for i in sets}, collections.Counter()
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            links.update((a, b))
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if v == old else v for k, v in root.items()}
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates.similar_documents(docs, rule).collect()}
    assert found == {i: (len(sets[i]), root[i], links[i]) for i in sets}
    assert near_duplicates.similar_documents(no_docs).count() == 0


def test_repeated_passages(docs, no_docs):
    seen, expected = set(), {}
    for i, text in TEXTS:
        data = (text or "").encode()
        own = {data[k : k + 50]: k for k in range(len(data) - 49)}
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if data[k : k + 50] in seen:
                gone[k : k + 50] = b"\1" * 50
        seen |= own.keys()
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected[i] = (len(data), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest())
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_passages.remove_repeats(docs).drop("kept").collect()}
    assert found == expected
    kept = repeated_passages.remove_repeats(docs, whole_characters=True, keep_columns=["doc_id", "text"])
    assert all(bytes(r["kept"]).decode() is not None for r in kept.collect())
    assert repeated_passages.remove_repeats(no_docs).count() == 0
    # Long texts in overlapping pieces and ranges over several parts give the same spans.
    usual, small = (sorted((r["doc_id"], bytes(r["spans"])) for r in repeated_passages.repeated_spans(docs, **limits).collect())
                    for limits in ({}, {"block_bytes": 700, "part_bytes": 5}))
    assert usual == small and len(usual) > 20


@pytest.mark.parametrize("size", [8, 13, 24, 50])
def test_sorted_suffixes(size):
    text = bytes(RANDOM.choice(b"ab") for _ in range(400)) + b"\0" * 70 + b"\xff" * 90 + b"ab" * 100
    at = np.array(RANDOM.sample(range(len(text) - size + 1), 500))
    order, fresh = repeated_passages.sorted_suffixes(np.frombuffer(text, np.uint8), at, size)
    leads = [text[k : k + size] for k in at[order]]
    assert sorted(order) == list(range(500)) and leads == sorted(leads)
    assert list(fresh) == [i for i, lead in enumerate(leads) if i == 0 or lead != leads[i - 1]]


def test_decontamination(spark, docs, no_docs):
    items = [(1, TEXTS[12][1]), (2, " ".join(TEXTS[1][1].split()[20:40])), (10, TEXTS[5][1]), (3, None), (4, "..."), (1, TEXTS[12][1])]
    windows = collections.defaultdict(set)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(str(item))
    expected = {}
    for i, text in TEXTS:
        w, hit, names = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[tuple(w[k : k + size])]
        expected[i] = (len(w), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_windows in (1_000_000, 5):
        found = decontamination.contamination(docs, benchmark, block_windows=block_windows).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    assert decontamination.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.contamination(no_docs, benchmark).count() == 0


def test_quality_rules(docs, no_docs):
    expected = {}
    for i, text in TEXTS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)
    found = quality_rules.quality_rules(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in found} == expected
    assert not any(r["kept"] and r["base_failed"] for r in found)
    assert quality_rules.quality_rules(no_docs).count() == 0


def made_up_language(letters, common_share, seed):
    """Sentences of a made-up language: common_share of the words come from 40 short ones, the others are long and rare."""
    letter = random.Random(seed)
    short = ["".join(letter.choice(letters) for _ in range(letter.randint(1, 2))) for _ in range(40)]
    weights = [1 / (i + 1) for i in range(40)]

    def text(n, share=common_share):
        return " ".join(letter.choices(short, weights)[0] if letter.random() < share else "".join(letter.choice(letters) for _ in range(9)) for _ in range(n))

    return text


def test_one_language_must_match_characters_and_words(spark):
    latin, unspaced, long_worded = (made_up_language(*x) for x in (("abcdefghij", 0.4, 1), ("天地人日月山川", 0.0, 2), ("abcdefghijklm", 0.15, 3)))
    rows = [(i, latin(200), "la") for i in range(100)] + [(100 + i, unspaced(80), "zh" if i else None) for i in range(20)]
    rows += [(200 + i, long_worded(300), "lo") for i in range(40)] + [(240, long_worded(60), "lo")]
    junk = [(300 + i, latin(n, 0.0), "la") for i, n in enumerate((60, 90, 200, 400))]  # made-up text without a common word
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality_rules(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string")).collect()}
    assert [i for i, _, _ in rows if not kept[i]] == []
    assert [i for i, _, _ in junk if kept[i]] == []


def test_rare_languages_are_judged_by_their_own_words(spark):
    scripts = ["".join(chr(0x4E00 + 20 * i + k) for k in range(20)) for i in range(130)]
    rows = [(i, made_up_language(letters, 0.4, i)(300 - i), f"l{i}") for i, letters in enumerate(scripts)]
    found = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert found.filter("NOT kept").count() == 0


def test_js_distance():
    same, apart = np.array([[0.5, 0.5, 0.0], [0.0, 0.0, 1.0]]), np.array([0.5, 0.5, 0.0])
    assert quality_rules.js_distance(same, apart).tolist() == [0.0, 1.0]


def best_split(text, scores):
    """All splits of a short text, the best by score."""
    lowest = min(scores.values()) - sentencepiece.UNKNOWN_PENALTY
    best = {0: (0.0, [])}
    for end in range(1, len(text) + 1):
        options = [(best[a][0] + scores.get(text[a:end], lowest), [*best[a][1], text[a:end]]) for a in range(end)
                   if text[a:end] in scores or end - a == 1]
        best[end] = max(options, key=lambda o: o[0])
    return best[len(text)]


def test_piece_search_and_round_trip(spark):
    letters = random.Random(3)
    pieces = {"▁": -9.0} | {"▁" * letters.randint(0, 1) + "".join(letters.choice("abé") for _ in range(letters.randint(1, 4))): -letters.uniform(1, 8) for _ in range(60)}
    entries = [("<unk>", 0.0, False, True), *((f"<0x{b:02X}>", 0.0, True, False) for b in range(256)), *((p, s, False, False) for p, s in pieces.items())]
    vocabulary = sentencepiece.Pieces.build(entries)
    texts = ["".join(letters.choice("abé  x€\n") for _ in range(letters.randint(1, 30))) for _ in range(80)] + ["ab" * 200, "", None, "a▁b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lowest = min(0.0, *pieces.values()) - sentencepiece.UNKNOWN_PENALTY
    for row in sentencepiece.encode(rows, vocabulary).collect():
        text = texts[row["doc_id"]] or ""
        assert row["round_trip"] == ("▁" not in text) and row["n_tokens"] == len(row["ids"])
        assert sentencepiece.decode(np.array(row["ids"], dtype=int), vocabulary) == text.replace("▁", " ")
        if text:
            score = sum(vocabulary.scores[i] for i in row["ids"] if i > 256)
            marked = "▁" + text.replace(" ", "▁")
            unknown = sum(c not in pieces for c in marked)
            assert score + unknown * lowest == pytest.approx(best_split(marked, pieces)[0])


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: toxic ones hold one of two invented insults, bad ones are full of marks."""
    rows, labels = [], []
    for i in range(600):
        toxic, good = i % 4 == 0, i % 3 > 0
        words = prose(40).split(" ")
        if toxic:
            words[RANDOM.randrange(40)] = RANDOM.choice(["zorbling", "zorbler", "quaxhead"])
        rows.append((i, " ".join(words if good else [w + "###" if j % 2 else w for j, w in enumerate(words)])))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame([*rows, (None, None), (1000, None)], "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_rows(labelled, no_docs):
    docs, labels = labelled
    grammar = toxicity.learn_grammar(docs, labels)
    truth = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    rows = toxicity.score_toxicity(docs, grammar).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert len(rows) == 602 and len(held) > 80 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in held) >= 0.95 * len(held)
    assert toxicity.score_toxicity(no_docs, toxicity.Grammar()).count() == 0


@pytest.mark.parametrize("clause,kind", [([1], 0), ([3, 0, 1], 1), ([4, 0, 1], 2), ([5, 3, 1], 3), ([2, 3], 4), ([4, 2, 3], 5), ([2], -1), ([4, 0, 0, 0, 1], 0), ([], -1)])
def test_clause_machine(clause, kind):
    step, kinds = toxicity.compose()
    state = 0
    for symbol in clause:
        state = step[state, symbol]
    assert kinds[state] == kind


def test_quality_on_held_out_rows(labelled, no_docs):
    docs, labels = labelled
    measured = quality_classifier.document_statistics(docs)
    model = quality_classifier.fit(measured, labels)
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    rows = quality_classifier.score_quality(measured, model).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert len(rows) == 602 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in held) >= 0.95 * len(held)
    assert quality_classifier.fit(measured, labels.limit(0)) is None
    assert quality_classifier.score_quality(quality_classifier.document_statistics(no_docs), None).count() == 0


@pytest.mark.parametrize(("text", "repeats"), [("\nfoo bar\nfoo bar", 1), ("foo\n\n\nfoo\nfoo", 2), ("foo\nfoo\n", 1), ("\n\n", 0), ("", 0), ("foo", 0)])
def test_repeated_lines_next_to_line_ends(spark, text, repeats):
    docs = spark.createDataFrame([(0, "foo\n"), (1, text), (2, "foo")], "doc_id long, text string").coalesce(1)
    assert [r["n_dup_lines"] for r in quality_rules.quality_rules(docs).orderBy("doc_id").collect()] == [0, repeats, 0]


def test_shuffled_rows_go_once_a_table_is_stored(spark):
    def shuffle_files():
        folder = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {folder.apply(k).getName() for k in range(folder.size()) if folder.apply(k).getName().startswith("shuffle_")}

    before = shuffle_files()
    table = stored(spark.range(1000).repartition(7, "id"), "kept_table")
    for _ in range(50):  # the files are deleted in the background
        if not shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert table.count() == 1000


def test_near_copies_shuffle_less_than_their_shingles(spark):
    # Made-up texts without a repeated phrase: only the two near copies have anything to compare.
    texts = [" ".join(f"w{k}x{i}" for i in range(200)) for k in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (20, texts[3] + " more"), (21, texts[5])], "doc_id long, text string")
    rows = docs.withColumn("slot", near_duplicates._slot())
    every, rule = near_duplicates._slots(docs.filter("doc_id < 21")), near_duplicates.Similarity()
    known = near_duplicates.shingle_frequencies(rows, rule, every)
    sent = rows.mapInArrow(near_duplicates._document_tokens(known, rule, every, prefixes=False), "doc_id long, n long, tokens binary").collect()
    assert {(r["doc_id"], r["n"], len(r["tokens"]) // 8) for r in sent} == {(3, 196, 196), (20, 197, 196)}
    linked = {r["doc_id"]: (r["component_id"], r["n_links"]) for r in near_duplicates.similar_documents(docs).collect()}
    assert linked == {k: (k, 0) for k in range(20)} | {3: (3, 1), 20: (3, 1), 5: (5, 1), 21: (5, 1)}
