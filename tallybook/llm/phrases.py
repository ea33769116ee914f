"""Collocations: phrases of two to four words that come up far more often than their parts would suggest.

Method: vertical partitioning of a suffix tree. Every word of a text starts a
suffix, cut after four words. The suffixes are dealt by their leading words into
groups that fit in memory; a lead too frequent for one group is split by its next
word. Each group then builds its part of the tree on its own: its suffixes are
sorted, equal ones are leaves with a count, and a phrase's count is the total of
the leaves below it. Leads that were split are counted while they are found.

Words stand as 64-bit hashes until the phrases of the result are spelled out again.
Equal suffixes of a block of text are added up before they travel, and all of a block that
go to one group travel as one row: its distinct words once, and their places in each suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.storage import stored
from tallybook.llm.words import TextBlock, blocks, byte_set, column_or_null, mix, run_hashes

#: Suffixes are cut after this many words.
DEPTH = 4

#: Suffixes that one group may hold; about 50 bytes each in memory.
GROUP_SUFFIXES = 1 << 21

#: Small corpora are dealt into this many groups too, so that tasks share them evenly.
LEAST_GROUPS = 256

#: Texts are taken in blocks of about this many bytes.
BLOCK_BYTES = 1 << 22

#: Words end at blanks and tabs, pieces also at punctuation and line ends.
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".,;:!?\n\v\f\r")] = True
_WORD = byte_set((0x20, 0x20), (0x09, 0x09)) & ~_ENDS

_KEYS = [f"w{i}" for i in range(1, DEPTH + 1)]


class _Suffixes:
    """The suffixes of a block of texts: word hashes, words left in the piece, language of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> None:
        self.block = TextBlock(data, offsets, _WORD)
        self.words = self.block.word_hashes()
        starts, ends = self.block.starts, self.block.ends
        n = len(starts)
        ended = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(_ENDS[self.block.data], out=ended[1:])
        last = np.ones(n, dtype=bool)
        last[:-1] = ended[starts[1:]] != ended[ends[:-1]]
        last[self.block.first[1:][self.block.n_words > 0] - 1] = True
        after = np.flatnonzero(last) + 1
        self.left = np.minimum(after[np.searchsorted(after, np.arange(n), side="right")] - np.arange(n), DEPTH) if n else np.zeros(0, np.int64)
        self.lang = np.repeat(langs, self.block.n_words)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[_Suffixes]:
    for batch in batches:
        langs = batch.column(1).to_numpy().view(np.uint64)
        for row, data, offsets in blocks(batch.column(0), BLOCK_BYTES):
            yield _Suffixes(data, offsets, langs[row : row + len(offsets) - 1])


def _lang(docs: DataFrame) -> Column:
    return F.coalesce(column_or_null(docs, "lang"), F.lit("und"))


def _texts(docs: DataFrame) -> DataFrame:
    """text, and the hash that stands for its language."""
    return docs.select(column_or_null(docs, "text").alias("text"), F.xxhash64(_lang(docs)).alias("lang"))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _word_counts(docs: DataFrame) -> DataFrame:
    """lang, word (hash), text, n for every distinct word of every language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _scan(batches):
            _, at, n = np.unique(mix(found.words ^ found.lang), return_index=True, return_counts=True)
            data = found.block.data.tobytes()
            spans = zip(found.block.starts[at].tolist(), found.block.ends[at].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [_signed(found.lang[at]), _signed(found.words[at]), pa.array([data[a:b].decode() for a, b in spans], pa.string()), pa.array(n.astype(np.int64))], ["lang", "word", "text", "n"])

    rows = _texts(docs).mapInArrow(run, "lang long, word long, text string, n long")
    return rows.groupBy("lang", "word", "text").agg(F.sum("n").alias("n"))


def _longer_leads(docs: DataFrame, leads: np.ndarray, size: int, limit: int) -> DataFrame:
    """Leads of `size` words that begin with one of the given leads and have more than `limit` suffixes."""
    sent = docs.sparkSession.sparkContext.broadcast(leads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _scan(batches):
            at = np.flatnonzero(found.left >= size)
            at = at[np.isin(mix(run_hashes(found.words, at, size - 1) ^ found.lang[at]), sent.value)]
            key, first, n = np.unique(mix(run_hashes(found.words, at, size) ^ found.lang[at]), return_index=True, return_counts=True)
            first = at[first]
            words = [_signed(found.words[first + i]) if i < size else pa.array(np.zeros(len(key), np.int64)) for i in range(DEPTH)]
            yield pa.RecordBatch.from_arrays([_signed(key), _signed(found.lang[first]), *words, pa.array(n.astype(np.int64))], ["lead", "lang", *_KEYS, "n"])

    rows = _texts(docs).mapInArrow(run, f"lead long, lang long, {', '.join(f'{k} long' for k in _KEYS)}, n long")
    return rows.groupBy("lead", "lang", *_KEYS).agg(F.sum("n").alias("n")).filter(F.col("n") > limit)


def _packed(part: np.ndarray, depth: np.ndarray, n: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per part: the distinct values of its suffixes' columns, and for each suffix their places, depth and count."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    rows: tuple[list, ...] = ([], [], [], [])
    for rows_of_part in np.split(order, starts[1:]) if len(parts) else []:
        values, places = np.unique(np.concatenate([c[rows_of_part] for c in columns]), return_inverse=True)
        narrow = np.uint16 if len(values) <= 1 << 16 else np.uint32
        for held, array in zip(rows, (values, places.astype(narrow), depth[rows_of_part].astype(np.uint8), n[rows_of_part].astype(np.uint32)), strict=True):
            held.append(array.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *[pa.array(r, pa.binary()) for r in rows]], _PACKED)


_PACKED = ["part", "hashes", "places", "depth", "n"]


def _unpacked(group: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """depth, count and columns of all suffixes of a part."""
    depths, counts, columns = [], [], []
    for hashes, places, depth, n in zip(*(group[c].to_pylist() for c in _PACKED[1:]), strict=True):
        values = np.frombuffer(hashes, np.int64)
        narrow = np.uint16 if len(values) <= 1 << 16 else np.uint32
        columns.append(values[np.frombuffer(places, narrow)].reshape(DEPTH + 1, -1))
        depths.append(np.frombuffer(depth, np.uint8))
        counts.append(np.frombuffer(n, np.uint32))
    return np.concatenate(depths), np.concatenate(counts).astype(np.int64), list(np.concatenate(columns, axis=1))


def _tree_counts(group: pa.Table, min_count: int) -> pa.Table:
    """Counts of all phrases in one group of suffixes, read from the sorted suffixes' totals.

    A suffix's depth is the length of the lead it was dealt by; shorter phrases are counted elsewhere.
    """
    depth, n, columns = _unpacked(group)
    order = np.lexsort(columns[::-1])
    depth, n, (lang, *words) = depth[order], n[order], [c[order] for c in columns]
    new = np.ones(len(n), dtype=bool)
    new[1:] = lang[1:] != lang[:-1]
    out = []
    for size, word in enumerate(words, 1):
        new[1:] |= word[1:] != word[:-1]
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(n, starts)
        kept = (totals >= min_count) & (word[starts] != 0) & (depth[starts] <= size)
        at = starts[kept]
        phrase = [w[at] if i < size else np.zeros(len(at), np.int64) for i, w in enumerate(words)]
        out.append(pa.table({"lang": lang[at], "size": np.full(len(at), size, np.int32), **dict(zip(_KEYS, phrase, strict=True)), "n": totals[kept]}))
    return pa.concat_tables(out)


def phrase_counts(docs: DataFrame, words: DataFrame, min_count: int, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """lang, size, w1 to w4 (word hashes, 0 beyond the end) and n of every phrase found at least min_count times.

    words: the result of counting single words.
    """
    spark = docs.sparkSession
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    groups = max(LEAST_GROUPS, -(-total // group_suffixes))
    limit = max(total // groups, min_count)

    # Leads above the limit: at most `groups` of them per length, as all suffixes together are total.
    counted, leads = [], []
    heavy = words.filter(F.col("n") > limit).select("lang", F.col("word").alias("w1"), *[F.lit(0).cast("long").alias(k) for k in _KEYS[1:]], "n")
    rows = heavy.select("lang", "w1").toArrow()
    langs, first_words = (rows[c].to_numpy().view(np.uint64) for c in ("lang", "w1"))
    found = np.sort(mix(run_hashes(first_words, np.arange(len(first_words)), 1) ^ langs))
    for size in range(1, DEPTH):
        counted.append(heavy.select("lang", F.lit(size).alias("size"), *_KEYS, "n"))
        leads.append(found)
        if not len(found) or size == DEPTH - 1:
            break
        heavy = stored(_longer_leads(docs, found, size + 1, limit), "frequent_leads")
        found = np.sort(heavy.select("lead").toArrow()["lead"].to_numpy().view(np.uint64))
    sent = spark.sparkContext.broadcast(leads)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _scan(batches):
            at = np.arange(len(found.words))
            left = found.left
            shown = [np.where(left > i, found.words[np.minimum(at + i, len(at) - 1)], np.uint64(0)) for i in range(DEPTH)] if len(at) else [found.words] * DEPTH
            whole = found.lang
            for w in shown:
                whole = mix(whole * np.uint64(0x9E3779B97F4A7C15) + w)
            _, first, n = np.unique(whole, return_index=True, return_counts=True)
            depth = np.ones(len(first), dtype=np.int32)
            key = mix(run_hashes(found.words, first, 1) ^ found.lang[first])
            done = np.zeros(len(first), dtype=bool)
            for size, split in enumerate(sent.value, 1):
                longer = np.flatnonzero((depth == size) & np.isin(key, split))
                # A suffix that ends with a split lead has been counted with it.
                done[longer[left[first[longer]] == size]] = True
                longer = longer[left[first[longer]] > size]
                depth[longer] = size + 1
                key[longer] = mix(run_hashes(found.words, first[longer], size + 1) ^ found.lang[first[longer]])
            first, n, depth, key = first[~done], n[~done], depth[~done], key[~done]
            yield _packed(key % np.uint64(groups), depth, n, [found.lang[first], *[w[first] for w in shown]])

    columns = ", ".join(f"{k} long" for k in _KEYS)
    suffixes = _texts(docs).mapInArrow(run, "part int, hashes binary, places binary, depth binary, n binary")
    trees = suffixes.groupBy("part").applyInArrow(lambda group: _tree_counts(group, min_count), f"lang long, size int, {columns}, n long")
    for leads_of_size in counted:
        trees = trees.unionByName(leads_of_size.filter(F.col("n") >= min_count))
    return trees


def _part(first: int, last: int) -> list[Column]:
    """Words first to last (from 1) of a phrase as the key of that part."""
    return [F.col(_KEYS[i]) if i < last else F.lit(0).cast("long") for i in range(first - 1, last)] + \
        [F.lit(0).cast("long")] * (DEPTH - last + first - 1)


def _key(columns: list[Column]) -> Column:
    return F.struct(*[c.alias(k) for c, k in zip(columns, _KEYS, strict=True)])


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The `top` collocations of every language.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and those into
    words at blanks and tabs. A phrase of 2 to 4 words found a >= min_count times is scored at
    its weakest cut: ``floor(2000000 * a / (l + r))`` with l and r the counts of the two parts.
    Phrases inside a longer one that has at least 80% of their count are left out.

    docs: text, lang; a NULL text is empty, a NULL lang is "und", other columns are ignored.
    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score, best first.
    Languages without a phrase have no row. Words stand as 64-bit hashes until the result.
    """
    words = stored(_word_counts(docs), "word_counts")
    counts = stored(phrase_counts(docs, words, min_count, group_suffixes), "phrase_counts")
    phrases = counts.filter("size >= 2")

    cuts = [F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), _key(part).alias("part"), F.lit(size).alias("size"))
            for size in range(2, DEPTH + 1) for k in range(1, size)
            for side, part in (("l", _part(1, k)), ("r", _part(k + 1, size)))]
    whole = F.struct(*_KEYS)
    parts = (phrases.select("lang", whole.alias("phrase"), F.col("size").alias("of"), F.col("n").alias("a"), F.inline(F.filter(F.array(*cuts), lambda c: c["size"] == F.col("size"))))
             .drop("size"))
    known = counts.select("lang", whole.alias("part"), F.col("n").alias("found"))
    sides = (parts.join(known, ["lang", "part"]).groupBy("lang", "phrase", "of", "a", "k")
             .agg(F.max(F.when(F.col("side") == "l", F.col("found"))).alias("l"), F.max(F.when(F.col("side") == "r", F.col("found"))).alias("r")))
    big = "decimal(38,0)"
    score = F.expr(f"(cast(2000000 as {big}) * cast(a as decimal(20,0))) div (cast(l as {big}) + r)").cast("long")
    scored = (sides.withColumn("score", score).groupBy("lang", "phrase", "of", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = [F.struct(_key(_part(i, j)).alias("phrase"), F.lit(size).alias("size"))
             for size in range(3, DEPTH + 1) for i in range(1, size) for j in range(i + 1, size + 1) if j - i + 1 < size]
    covered = (phrases.filter("size >= 3").select("lang", "n", F.inline(F.filter(F.array(*inner), lambda c: c["size"] == F.col("size"))))
               .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(covered, ["lang", "phrase"], "left")
            .filter(F.expr("longer IS NULL OR cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * 80"))
            .select("lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("cut.score").alias("score")))

    # Only phrases that can be in the result are spelled out: the best ones and those level with the last of them.
    by_lang = Window.partitionBy("lang")
    best = stored(kept.withColumn("place", F.rank().over(by_lang.orderBy(F.desc("score"), F.desc("a")))).filter(F.col("place") <= top), "best_phrases")
    spelled = (best.select("lang", "phrase", F.posexplode(F.array(*[F.col("phrase")[k] for k in _KEYS])).alias("i", "word")).filter("word <> 0")
               .join(words.select("lang", "word", "text", F.col("n").alias("said")), ["lang", "word"])
               .groupBy("lang", "phrase", "i").agg(F.max_by("text", F.struct("said", "text")).alias("text"))
               .groupBy("lang", "phrase").agg(F.sort_array(F.collect_list(F.struct("i", "text"))).alias("words"))
               .select("lang", F.col("phrase").alias("key"), F.array_join(F.col("words.text"), " ").alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    names = docs.select(_lang(docs).alias("name")).distinct().select("name", F.xxhash64("name").alias("lang"))
    rows = best.withColumnRenamed("phrase", "key").join(spelled, ["lang", "key"]).join(totals, "lang").join(names, "lang")
    return (rows.withColumn("rank", F.row_number().over(by_lang.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
            .filter(F.col("rank") <= top).select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score"))
