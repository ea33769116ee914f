"""Words, word shingles and their hashes for whole Arrow batches of texts.

The text column of an Arrow batch is one buffer of UTF-8 bytes. Words are
runs of bytes of a given set, and both word and shingle hashes are running
sums over that buffer, so numpy handles megabytes of text without making one
Python object per word. A word never crosses the end of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are taken in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21

#: Hashes are dealt into this many parts where equal ones must meet.
PARTS = 4096

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BASE = np.uint64(0xD1342543DE82EF95)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table over bytes that is True for every byte not in the inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


#: Words as runs of anything but blanks and control white space.
NON_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words as runs of letters, digits and non-ASCII characters; the text is lower-cased first.
WORD_CHARS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that equal inputs stay equal and others spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


def _inverse(x: int) -> int:
    return pow(x, -1, 1 << 64)


class _PowerTable:
    """Powers of an odd base and of its inverse modulo 2**64, grown when a longer block comes."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up = _powers(self.base, n)
            self.down = _powers(np.uint64(_inverse(int(self.base))), n)
        return self.up, self.down


_BYTE_POWERS = _PowerTable(_BASE)
_WORD_POWERS = _PowerTable(_SHINGLE_BASE)


class TextBlock:
    """Consecutive texts of a batch as one byte array, with the words found in it.

    data: lower-cased bytes; text_ends: end of each text in data;
    starts, ends: byte span of each word; first: index of each text's first
    word, with one more entry for the end. Null texts have no bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool = True) -> None:
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        self._sums: np.ndarray | None = None
        inside = word_bytes[self.data]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        before[cuts] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1:] = False
        after[:-1] = inside[1:]
        inner = offsets[1:][offsets[1:] > 0] - 1
        after[inner] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span of the block."""
        up, down = _BYTE_POWERS.get(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def spans(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text index and first word of every run of `size` words that lies within one text."""
        counts = np.maximum(self.n_words - size + 1, 0)
        text = np.repeat(np.arange(len(self)), counts)
        skipped = np.cumsum(counts) - counts
        return text, np.arange(len(text)) - np.repeat(skipped, counts) + np.repeat(self.first[:-1], counts)


def run_hashes(words: np.ndarray, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Hash of each run of `size` words that begins at starts, from the words' hashes."""
    up, down = _WORD_POWERS.get(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return mix((sums[starts + size] - sums[starts]) * down[starts])


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose key occurs more than once, and those of them that are not the first.

    Only the repeated keys are sorted with their positions, so texts with few
    repeats cost one plain sort.
    """
    ordered = np.sort(keys)
    values = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(values, keys), len(values) - 1)
    where = np.flatnonzero(values[at] == keys)
    order = np.argsort(at[where], kind="stable")
    value = at[where][order]
    later = np.ones(len(value), dtype=bool)
    later[1:] = value[1:] == value[:-1]
    later[:1] = False
    return where, np.sort(where[order][later])


def per_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return mix(hashes + (text.astype(np.uint64) + np.uint64(1)) * _BASE)


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of every text as (text index, hash), grouped by text.

    A text with fewer words than `size` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words = block.word_hashes()
    text, starts = block.spans(size)
    hashes = run_hashes(words, starts, size)
    _, later = repeated(per_text(text, hashes))
    if len(later):
        fresh = np.ones(len(text), dtype=bool)
        fresh[later] = False
        text, hashes = text[fresh], hashes[fresh]
    short = np.flatnonzero((block.n_words > 0) & (block.n_words < size))
    if len(short):
        whole = run_hashes(words, block.first[short], block.n_words[short])
        text, hashes = np.concatenate([text, short]), np.concatenate([hashes, whole])
        order = np.argsort(text, kind="stable")
        text, hashes = text[order], hashes[order]
    return text, hashes


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, offsets) of about max_bytes each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def column_or_null(df: DataFrame, name: str, kind: str = "string") -> Column:
    """The named column, or NULL where the table has none."""
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast(kind)


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """From rows sorted by part: each part with its byte strings joined."""
    last, held = -1, []
    for batch in batches:
        for part, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part != last:
                if held:
                    yield last, [b"".join(h) for h in held]
                last, held = part, [[] for _ in values]
            for h, v in zip(held, values, strict=True):
                h.append(v)
    if held:
        yield last, [b"".join(h) for h in held]
