"""Rule-based quality filter: repetition rules, then divergence from normal text.

Each document passes two gates. The base rules reject very short documents and
documents made of repeated passages. The others are compared with references
built from the whole corpus: one histogram of character classes and one of
common short words for every language. A document must lie within the limits of
both Jensen-Shannon distances for one and the same language, whichever it is
tagged with. Short documents are only noise in a histogram and skip this
comparison.

Some languages have few common short words, as those written without spaces.
Their words say nothing about a document that would hold only a handful of
them. Such a language speaks for documents tagged with it, and for others only
if no language with like characters can judge their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.words import NON_SPACE, TextBlock, blocks, column_or_null, per_text, repeated, run_hashes

#: Character classes: lower-case ASCII, upper-case ASCII, digits, non-ASCII, sentence marks, other marks.
N_CLASSES = 6
_CLASS = np.full(256, 5, dtype=np.int64)
_CLASS[97:123] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[128:] = 3
for _mark in b".,;:'\"?!()-":
    _CLASS[_mark] = 4
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Limits:
    """Thresholds of the filter.

    max_class_distance: largest Jensen-Shannon distance (0 to 1) to a
    language's character classes. max_word_ratio: largest distance to its common
    words, as a share of the distance of a text that holds none of them.
    min_common_words: common words that a document of its length should hold
    for this to tell anything. min_words: shorter documents are judged by the
    base rules alone. common_words: length of each word histogram.
    """

    max_class_distance: float = 0.3
    max_word_ratio: float = 0.975
    min_common_words: int = 15
    min_words: int = 50
    common_words: int = 64


def _short_words(block: TextBlock) -> np.ndarray:
    """Words of at most seven bytes packed into integers, 0 for longer ones."""
    sizes = block.ends - block.starts
    packed = np.zeros(len(sizes), dtype=np.int64)
    for i in range(7):
        has = sizes > i
        packed[has] = (packed[has] << 8) | block.data[block.starts[has] + i]
    packed[sizes > 7] = 0
    return packed


def _class_counts(block: TextBlock, raw: np.ndarray) -> np.ndarray:
    """Characters of each class per text, white space left out."""
    lead = NON_SPACE[raw] & ((raw & 0xC0) != 0x80)
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))[lead]
    return np.bincount(text * N_CLASSES + _CLASS[raw[lead]], minlength=len(block) * N_CLASSES).reshape(-1, N_CLASSES)


def language_counts(docs: DataFrame) -> DataFrame:
    """Word and character-class counts of the whole corpus: lang, kind, item, n.

    kind is word (item: a packed short word; 0 stands for all words) or class.
    Tasks count their own rows first; only sums are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        words: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            langs = np.array([x or "" for x in batch["lang"].to_pylist()], dtype=object)
            for row, raw, offsets in blocks(batch["text"]):
                block = TextBlock(raw, offsets, NON_SPACE)
                packed, classes, n_words = _short_words(block), _class_counts(block, raw), block.n_words
                own = langs[row : row + len(block)]
                for lang in set(own):
                    mine = own == lang
                    found = totals.setdefault(lang, np.zeros(N_CLASSES + 1, dtype=np.int64))
                    found[:N_CLASSES] += classes[mine].sum(axis=0)
                    found[N_CLASSES] += n_words[mine].sum()
                    short = packed[np.repeat(mine, n_words)]
                    parts = words.setdefault(lang, [])
                    parts.append(np.unique(short[short > 0], return_counts=True))
                    if len(parts) > 16:
                        words[lang] = [_merge(parts)]
        for lang, found in totals.items():
            items, counts = _merge(words[lang])
            n = N_CLASSES + 1
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (n + len(items)), pa.string()),
                "kind": pa.array(["class"] * N_CLASSES + ["word"] * (1 + len(items)), pa.string()),
                "item": pa.array(np.concatenate([np.arange(N_CLASSES), [0], items]).astype(np.int64)),
                "n": pa.array(np.concatenate([found, counts]).astype(np.int64)),
            })

    rows = docs.select(F.col("text").cast("string").alias("text"), column_or_null(docs, "lang").alias("lang"))
    return rows.mapInArrow(count, "lang string, kind string, item long, n long").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    items, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return items, np.bincount(at, weights=np.concatenate([p[1] for p in parts]), minlength=len(items)).astype(np.int64)


def language_references(docs: DataFrame, limits: Limits) -> list[dict]:
    """The reference histograms: one entry of up to common_words words for every language."""
    by_count = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    top = (language_counts(docs).withColumn("place", F.row_number().over(by_count))
           .filter(F.col("place") <= limits.common_words + 1)
           .groupBy("lang").agg(
               F.max(F.when((F.col("kind") == "word") & (F.col("item") == 0), F.col("n"))).alias("n_words"),
               F.map_from_entries(F.collect_list(F.when(F.col("kind") == "class", F.struct("item", "n")))).alias("classes"),
               F.collect_list(F.when((F.col("kind") == "word") & (F.col("item") > 0), F.struct("item", "n"))).alias("words")))
    out = []
    for row in top.filter("n_words > 0").orderBy(F.desc("n_words"), "lang").collect():
        words = sorted((w["item"], w["n"]) for w in row["words"] or [])
        shares = [n / row["n_words"] for _, n in words]
        word_shares = np.array([*shares, max(0.0, 1 - sum(shares))])
        no_common_word = np.array([[0.0] * len(shares) + [1.0]])
        classes = np.array([row["classes"].get(i, 0) for i in range(N_CLASSES)], dtype=float)
        out.append({"lang": row["lang"],
                    "words": np.array([w for w, _ in words], dtype=np.int64),
                    "word_shares": word_shares,
                    "max_word_distance": limits.max_word_ratio * js_distance(no_common_word, word_shares)[0],
                    "class_shares": classes / max(classes.sum(), 1)})
    return out


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of p to the distribution q."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _measure(raw: np.ndarray, offsets: np.ndarray, langs: np.ndarray, references: list[dict], limits: Limits) -> dict[str, np.ndarray]:
    block = TextBlock(raw, offsets, NON_SPACE, lower=False)
    n, n_words = len(block), block.n_words
    text_of_byte = np.repeat(np.arange(n), np.diff(offsets))
    word_chars = np.bincount(text_of_byte[NON_SPACE[raw] & ((raw & 0xC0) != 0x80)], minlength=n)
    n_symbols = np.bincount(text_of_byte[_SYMBOL[raw]], minlength=n)

    hashes = block.word_hashes()
    text, starts = block.spans(5)
    again, _ = repeated(per_text(text, run_hashes(hashes, starts, 5)))
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(covered, starts[again], 1)
    np.add.at(covered, starts[again] + 5, -1)
    text_of_word = np.repeat(np.arange(n), n_words)
    n_repeat = np.bincount(text_of_word[np.cumsum(covered)[:-1] > 0], minlength=n)

    breaks = np.flatnonzero(raw == 10)
    begins, ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
    lines = block.span_hashes(begins, ends)
    with_word = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, begins)
    text_of_line = np.searchsorted(offsets, begins, side="right") - 1
    text_of_line, lines = text_of_line[with_word], lines[with_word]
    _, later = repeated(per_text(text_of_line, lines))
    n_dup_lines = np.bincount(text_of_line[later], minlength=n)

    classes = _class_counts(block, raw).astype(float)
    classes /= np.maximum(classes.sum(axis=1, keepdims=True), 1)
    packed = _short_words(TextBlock(raw, offsets, NON_SPACE))
    class_distance, word_distance, closest = np.ones(n), np.ones(n), np.full(n, np.inf)
    normal, judged, unsure, unsure_own = np.zeros((4, n), dtype=bool)
    for ref in references:
        size = len(ref["words"])
        at = np.minimum(np.searchsorted(ref["words"], packed), max(size - 1, 0))
        known = ref["words"][at] == packed if size else np.zeros(len(packed), dtype=bool)
        shares = np.bincount(text_of_word * (size + 1) + np.where(known, at, size), minlength=n * (size + 1))
        shares = shares.reshape(n, size + 1) / np.maximum(n_words, 1)[:, None]
        by_class, by_word = js_distance(classes, ref["class_shares"]), js_distance(shares, ref["word_shares"])
        excess = np.maximum(by_class / limits.max_class_distance, by_word / max(ref["max_word_distance"], 1e-9))
        closer = excess < closest
        closest[closer], class_distance[closer], word_distance[closer] = excess[closer], by_class[closer], by_word[closer]
        alike = by_class <= limits.max_class_distance
        telling = n_words * ref["word_shares"][:-1].sum() >= limits.min_common_words
        normal |= alike & telling & (by_word <= ref["max_word_distance"])
        judged |= alike & telling
        unsure |= alike & ~telling
        unsure_own |= alike & ~telling & (langs == ref["lang"])
    failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
    odd = (n_words >= limits.min_words) & ~(normal | unsure_own | (unsure & ~judged))
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat, "base_failed": failed, "kept": ~failed & ~odd,
            "class_distance": class_distance, "word_distance": word_distance}


RULE_COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "base_failed boolean, kept boolean, class_distance double, word_distance double")


def quality_rules(docs: DataFrame, limits: Limits = Limits(), keep_columns: list[str] | None = None) -> DataFrame:
    """Measure every document and decide whether to keep it.

    docs needs a text column (NULL counts as empty) and may have lang. Returns
    keep_columns (default doc_id) with the measures of RULE_COLUMNS; where
    names clash the measures win. Both distances are those to the language that
    fits best. An empty table gives an empty result.
    Documents without words fail the base rules.
    """
    references = language_references(docs, limits)
    measures = [c.split()[0] for c in RULE_COLUMNS.split(", ")]
    carried = [c for c in keep_columns or ["doc_id"] if c not in measures]
    rows = docs.select(*[F.col(f"`{c}`") for c in carried], F.col("text").cast("string").alias("_text"),
                       F.coalesce(column_or_null(docs, "lang").cast("string"), F.lit("")).alias("_lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["_lang"].to_pylist(), dtype=object)
            parts = [_measure(raw, offsets, langs[row : row + len(offsets) - 1], references, limits) for row, raw, offsets in blocks(batch["_text"])]
            if parts:
                found = [pa.array(np.concatenate([p[m] for p in parts])) for m in measures]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), *found], names=[*carried, *measures])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("_text", "_lang"))
    return rows.mapInArrow(run, f"{kinds}, {RULE_COLUMNS}")
