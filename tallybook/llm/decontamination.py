"""Benchmark decontamination: find documents that contain passages of test items.

A passage is a window of consecutive item words. Every window is represented
by its rarest shingle in the documents, so common phrases never produce
candidates. Document positions are joined with these shingles, the shingle's
place in the window gives the only possible start, and the whole window is
then compared. A window that holds its rarest shingle at the wrong place or
too close to the end of the text is ruled out before the comparison.

The benchmark is taken in blocks of bounded size, each sent to all tasks;
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.words import WORD_CHARS, TextBlock, blocks, run_hashes

#: Words of a shingle; windows with fewer words are their own shingle.
SHINGLE = 4


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Windows of `size` words of every item: item_id, length, window (hash), shingles (hashes in order).

    An item with fewer words, but not none, is one window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in blocks(batch["text"]):
                block = TextBlock(raw, offsets, WORD_CHARS)
                hashes = block.word_hashes()
                for length in range(1, size + 1):
                    text, starts = block.spans(length)
                    if length < size:
                        whole = block.n_words[text] == length
                        text, starts = text[whole], starts[whole]
                    if not len(text):
                        continue
                    run_size = min(SHINGLE, length)
                    parts = [run_hashes(hashes, starts + i, run_size).view(np.int64) for i in range(length - run_size + 1)]
                    yield pa.RecordBatch.from_arrays(
                        [batch["item_id"].take(pa.array(row + text)), pa.array(np.full(len(text), length, np.int32)),
                         pa.array(run_hashes(hashes, starts, length).view(np.int64)), pa.array(list(np.column_stack(parts)))],
                        names=["item_id", "length", "window", "shingles"])

    rows = items.filter("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "item_id string, length int, window long, shingles array<long>").distinct()


@dataclass(frozen=True)
class WindowIndex:
    """Windows ordered by shingle size and rarest shingle, with the shingle's place in the window."""

    sizes: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    windows: np.ndarray
    items: np.ndarray

    @staticmethod
    def build(windows: pa.Table, counts: dict[int, int]) -> WindowIndex:
        keys, places = [], []
        for shingles in windows["shingles"].to_pylist():
            rarest = min(range(len(shingles)), key=lambda i: (counts.get(shingles[i], 0), shingles[i]))
            keys.append(shingles[rarest])
            places.append(rarest)
        lengths = windows["length"].to_numpy()
        sizes, key = np.minimum(lengths, SHINGLE), np.array(keys, np.int64).view(np.uint64)
        order = np.lexsort((key, sizes))
        return WindowIndex(sizes[order], key[order], np.array(places)[order], lengths[order],
                           windows["window"].to_numpy().view(np.uint64)[order], np.array(windows["item_id"].to_pylist(), dtype=object)[order])

    def matches(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every occurrence of a window as (text, first word, row of the index)."""
        hashes = block.word_hashes()
        found = []
        for size in np.unique(self.sizes).tolist():
            low, high = np.searchsorted(self.sizes, [size, size + 1])
            keys = self.keys[low:high]
            text, starts = block.spans(size)
            shingles = run_hashes(hashes, starts, size)
            hit = np.flatnonzero(_holds(np.unique(keys), shingles))
            left = np.searchsorted(keys, shingles[hit], side="left")
            n = np.searchsorted(keys, shingles[hit], side="right") - left
            row = low + np.arange(n.sum()) + np.repeat(left - np.cumsum(n) + n, n)
            text, starts = np.repeat(text[hit], n), np.repeat(starts[hit], n) - self.places[row]
            fits = (starts >= block.first[text]) & (starts + self.lengths[row] <= block.first[text + 1])
            text, starts, row = text[fits], starts[fits], row[fits]
            same = run_hashes(hashes, starts, self.lengths[row]) == self.windows[row]
            found.append((text[same], starts[same], row[same]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _holds(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _shingle_counts(docs: DataFrame, windows: pa.Table) -> dict[int, int]:
    """How often each of the windows' shingles occurs in all documents."""
    flat = windows["shingles"].combine_chunks()
    sizes = np.minimum(windows["length"].to_numpy(), SHINGLE).repeat(flat.value_lengths().to_numpy())
    values = flat.flatten().to_numpy().view(np.uint64)
    wanted = {size: np.unique(values[sizes == size]) for size in np.unique(sizes).tolist()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
        for batch in batches:
            for _, raw, offsets in blocks(batch["text"]):
                block = TextBlock(raw, offsets, WORD_CHARS)
                hashes = block.word_hashes()
                for size, keys in wanted.items():
                    shingles = run_hashes(hashes, block.spans(size)[1], size)
                    at = np.searchsorted(keys, shingles[_holds(keys, shingles)])
                    total[size] += np.bincount(at, minlength=len(keys))
        for size, keys in wanted.items():
            seen = total[size] > 0
            yield pa.RecordBatch.from_arrays([pa.array(keys[seen].view(np.int64)), pa.array(total[size][seen])], names=["shingle", "n"])

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {r["shingle"]: r["n"] for r in counts.toLocalIterator()}


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, share: int = 20, block_windows: int = 1_000_000) -> DataFrame:
    """How much of every document consists of benchmark passages.

    Returns doc_id, n_words, n_hit (words inside an occurring window), n_items
    (items with occurring windows), items_sha256 (of their sorted ids, joined
    by commas) and contaminated (n_hit > 0 and share * n_hit >= n_words). NULL
    and empty texts have no words; items without an id or words are ignored.
    block_windows bounds what is sent to the tasks at once: a larger benchmark
    takes more scans of the documents.
    """
    windows = item_windows(items, size).persist()
    n_blocks = max(1, -(-windows.count() // block_windows))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = None
    for i in range(n_blocks):
        part = windows.filter(F.pmod(F.xxhash64("item_id", "window"), F.lit(n_blocks)) == i).toArrow()
        index = WindowIndex.build(part, _shingle_counts(docs, part)) if part.num_rows else None
        hits = rows.mapInArrow(_find(index), f"doc_id {kind}, n_words long, spans array<array<int>>, items array<string>")
        found = hits if found is None else found.unionByName(hits)
    windows.unpersist()
    merged = found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                                         F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s[1] - F.greatest(s[0], a["end"]))).alias("n"), F.greatest(a["end"], s[1]).alias("end")))
    return (merged.withColumn("n_hit", covered["n"].cast("long"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def _find(index: WindowIndex | None):
    """Per document: its number of words, the merged word spans that windows cover, and the items they come from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in blocks(batch["text"]):
                block = TextBlock(raw, offsets, WORD_CHARS)
                spans: list[list[list[int]]] = [[] for _ in range(len(block))]
                items: list[set[str]] = [set() for _ in range(len(block))]
                if index is not None:
                    text, starts, window = index.matches(block)
                    order = np.lexsort((starts, text))
                    for t, a, w in zip(text[order].tolist(), (starts - block.first[text])[order].tolist(), window[order].tolist(), strict=True):
                        items[t].add(index.items[w])
                        end = a + int(index.lengths[w])
                        if spans[t] and a <= spans[t][-1][1]:
                            spans[t][-1][1] = max(end, spans[t][-1][1])
                        else:
                            spans[t].append([a, end])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(block)), pa.array(block.n_words), pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                     pa.array([sorted(i) for i in items], pa.list_(pa.string()))], names=["doc_id", "n_words", "spans", "items"])

    return run
