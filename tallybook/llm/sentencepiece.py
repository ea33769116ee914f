"""Encoding and decoding with a SentencePiece vocabulary.

The best split of a text into pieces is the one with the highest sum of log
scores, found by Viterbi search over a double-array trie of all pieces. A
character that no piece covers falls back to its UTF-8 bytes. Spaces become
the marker of the pieces, with one more in front of the text, and decoding
turns them back.

No piece of such vocabularies continues past the start of the next word, so
each word is searched once per block of texts, and all words of a block are
searched side by side in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.words import TextBlock, blocks, byte_set

MARKER = "▁"
#: What a character outside the vocabulary costs below the lowest score.
UNKNOWN_PENALTY = 10.0
#: Words up to this many bytes are searched side by side, longer ones one by one.
SIDE_BY_SIDE = 96
_NOT_SPACE = byte_set((0x20, 0x20))


@dataclass(frozen=True)
class Pieces:
    """A vocabulary and its trie. From node n, byte b leads to base[n] + b if check there is n."""

    pieces: list[bytes]  # text of every id, spaces for markers; empty for control symbols
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    ids: np.ndarray  # piece that ends at a node, or -1
    unknown: int

    @staticmethod
    def load(path: str) -> Pieces:
        """Read a SentencePiece model file on the calling machine."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        entries = [(model.id_to_piece(i), model.get_score(i), model.is_byte(i), model.is_control(i) or model.is_unknown(i)) for i in ids]
        return Pieces.build(entries, model.unk_id())

    @staticmethod
    def build(entries: list[tuple[str, float, bool, bool]], unknown: int = 0) -> Pieces:
        """From (piece, log score, is a byte, is a control symbol) in id order."""
        byte_ids = np.full(256, unknown)
        texts = []
        for i, (piece, _, is_byte, control) in enumerate(entries):
            if is_byte:
                byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]) if is_byte else b"" if control else piece.replace(MARKER, " ").encode())
        searched = sorted((text, i) for i, text in enumerate(texts) if text and not entries[i][2])
        for text, _ in searched:
            if b" " in text.lstrip(b" "):
                raise ValueError("a piece continues past the start of a word")
        base, check, ends = _double_array(searched)
        return Pieces(texts, np.array([e[1] for e in entries]), byte_ids, base, check, ends, unknown)


def _double_array(entries: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place the trie of the sorted entries into two arrays.

    Nodes with several children take the next stretch where all of them fit;
    an only child fills a gap that they left.
    """
    base, check, ends = {0: 0}, {0: 0}, {}
    gap, stretch, todo = 1, 1, [(0, 0, len(entries), 0)]
    while todo:
        node, low, high, depth = todo.pop()
        if low < high and len(entries[low][0]) == depth:
            ends[node] = entries[low][1]
            low += 1
        children: list[tuple[int, int, int]] = []
        while low < high:
            byte, end = entries[low][0][depth], low
            while end < high and entries[end][0][depth] == byte:
                end += 1
            children.append((byte, low, end))
            low = end
        if not children:
            continue
        if len(children) == 1:
            while gap in check or gap <= children[0][0]:
                gap += 1
            start = gap - children[0][0]
        else:
            while any(stretch + byte in check for byte, _, _ in children):
                stretch += 1
            start = stretch
        base[node] = start
        for byte, low, end in children:
            check[start + byte] = node
            todo.append((start + byte, low, end, depth + 1))
    size = max(check) + 257
    arrays = []
    for filled, default in ((base, size - 256), (check, -1), (ends, -1)):
        array = np.full(size, default, dtype=np.int32)
        array[list(filled.keys())] = list(filled.values())
        arrays.append(array)
    return tuple(arrays)


def _matches(data: np.ndarray, limits: np.ndarray, vocabulary: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every piece found in data as (start, end, id); limits gives the end of the word that holds each byte.

    An id of -1 is a single character that is no piece.
    """
    starts = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
    sizes = np.ones(len(starts), dtype=np.int32)
    lead = data[starts]
    for least in (0xC0, 0xE0, 0xF0):
        sizes += lead >= least
    sizes = np.minimum(sizes, limits[starts] - starts)
    covered = np.zeros(len(starts), dtype=bool)
    which, node, depth = np.arange(len(starts), dtype=np.int32), np.zeros(len(starts), dtype=np.int32), 0
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(which):
        at = starts[which] + depth
        inside = at < limits[starts[which]]
        which, node, at = which[inside], node[inside], at[inside]
        target = vocabulary.base[node] + data[at]
        going = (vocabulary.check[target] == node) & (target > 0)
        which, node = which[going], target[going]
        depth += 1
        piece = vocabulary.ids[node]
        hit = piece >= 0
        found.append((starts[which[hit]], starts[which[hit]] + depth, piece[hit]))
        covered[which[hit & (sizes[which] == depth)]] = True
    rest = np.flatnonzero(~covered)
    found.append((starts[rest], starts[rest] + sizes[rest], np.full(len(rest), -1)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def best_pieces(data: np.ndarray, bounds: np.ndarray, vocabulary: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Best split of each word data[bounds[i]:bounds[i + 1]]: ids of all words in a row, and the number of each."""
    n = len(bounds) - 1
    lengths = np.diff(bounds)
    start, end, piece = _matches(data, np.repeat(bounds[1:], lengths).astype(np.int32), vocabulary)
    lowest = vocabulary.scores.min() - UNKNOWN_PENALTY
    score = np.where(piece >= 0, vocabulary.scores[piece], lowest)
    offset = start - np.repeat(bounds[:-1], lengths)[start]
    best = np.full(len(data) + n + 1, -np.inf)
    word = np.repeat(np.arange(n, dtype=np.int32), lengths)[start]
    start_slot, end_slot = start + word, end + word  # every word has a slot more than bytes
    best[bounds[:-1] + np.arange(n)] = 0
    back = np.full(len(best), -1)
    step = np.minimum(offset, SIDE_BY_SIDE).astype(np.uint8)
    order = np.argsort(step, kind="stable")
    short = np.concatenate([[0], np.cumsum(np.bincount(step, minlength=SIDE_BY_SIDE + 1))])
    for i in range(SIDE_BY_SIDE):
        now = order[short[i] : short[i + 1]]
        total = best[start_slot[now]] + score[now]
        better = total > best[end_slot[now]]
        best[end_slot[now[better]]], back[end_slot[now[better]]] = total[better], now[better]
    rest = order[short[SIDE_BY_SIDE] :]
    for m in rest[np.argsort(start[rest], kind="stable")].tolist():
        total = best[start_slot[m]] + score[m]
        if total > best[end_slot[m]]:
            best[end_slot[m]], back[end_slot[m]] = total, m
    rounds, n_pieces = [], np.zeros(n, dtype=np.int64)
    which, at = np.arange(n)[lengths > 0], (bounds[1:] + np.arange(n))[lengths > 0]
    while len(which):  # the last piece of every word, then the one before it, and so on
        m = back[at]
        rounds.append((which, m))
        n_pieces[which] += 1
        at = start_slot[m]
        going = at > bounds[which] + which
        which, at = which[going], at[going]
    place = np.cumsum(n_pieces)
    taken = np.zeros(n_pieces.sum(), dtype=np.int64)
    for i, (which, m) in enumerate(rounds):
        taken[place[which] - 1 - i] = m
    owner = np.repeat(np.arange(n), n_pieces)
    spread = np.where(piece[taken] >= 0, 1, end[taken] - start[taken])
    ids = np.repeat(piece[taken], spread)
    nth = np.arange(len(ids)) - np.repeat(np.cumsum(spread) - spread, spread)
    missing = ids < 0
    ids[missing] = vocabulary.byte_ids[data[(np.repeat(start[taken], spread) + nth)[missing]]]
    return ids, np.bincount(owner, weights=spread, minlength=n).astype(np.int64)


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs that begin at starts."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class KnownWords:
    """Splits of the words met so far, by hash; emptied when it holds more than max_words."""

    def __init__(self, max_words: int = 1_000_000) -> None:
        self.max_words = max_words
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.counts = self.ids = np.zeros(0, np.int64)

    def trim(self) -> None:
        if len(self.hashes) > self.max_words:
            self.clear()

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """New words, ordered by hash."""
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, np.cumsum(counts) - counts + len(self.ids))
        self.counts = np.insert(self.counts, at, counts)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, ids])


def encode_block(raw: np.ndarray, offsets: np.ndarray, vocabulary: Pieces, known: KnownWords | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row and where each text's ids begin, with one more entry for the end."""
    if b"\xe2\x96\x81" in raw.tobytes():  # a marker in the text counts as a space
        texts = [raw[a:b].tobytes().replace(b"\xe2\x96\x81", b" ") for a, b in zip(offsets, offsets[1:])]
        raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    filled = np.diff(offsets) > 0
    data = np.insert(raw, offsets[:-1][filled], 32)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    space = ~_NOT_SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][filled]] = True
    begins = np.flatnonzero(begins)
    bounds = np.append(begins, len(data))
    hashes = TextBlock(data, offsets, _NOT_SPACE, lower=False).span_hashes(bounds[:-1], bounds[1:])
    known = known or KnownWords()
    values, first = np.unique(hashes, return_index=True)
    first = first[~known.holds(values)]
    sizes = (bounds[1:] - bounds[:-1])[first]
    words = data[_gather(begins[first], sizes)]
    known.add(hashes[first], *best_pieces(words, np.concatenate([[0], np.cumsum(sizes)]), vocabulary))
    at = np.searchsorted(known.hashes, hashes)
    each = known.counts[at]
    out = known.ids[_gather(known.starts[at], each)]
    known.trim()
    total = np.concatenate([[0], np.cumsum(each)])
    return out, total[np.searchsorted(begins, offsets)]


def decode(ids: np.ndarray, vocabulary: Pieces) -> str:
    """The text of a sequence of ids; bytes that are no valid UTF-8 become replacement characters."""
    text = b"".join([vocabulary.pieces[i] for i in ids.tolist()])
    return text.removeprefix(b" ").decode("utf-8", "replace")


class _Decoder:
    """Decodes many texts at once from one buffer of all pieces."""

    def __init__(self, vocabulary: Pieces) -> None:
        self.sizes = np.array([len(p) for p in vocabulary.pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(vocabulary.pieces), dtype=np.uint8)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        return self.data[_gather(self.starts[ids], self.sizes[ids])]


def encode(docs: DataFrame, vocabulary: Pieces) -> DataFrame:
    """Encode every whole text: doc_id, n_tokens, round_trip, ids.

    round_trip tells whether the decoded ids equal the text; only texts that
    hold the marker character itself differ. NULL and empty texts have no ids
    and count as equal. Columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, known = _Decoder(vocabulary), KnownWords()
        for batch in batches:
            for row, raw, offsets in blocks(batch["text"]):
                ids, begins = encode_block(raw, offsets, vocabulary, known)
                same = _same(decoder(ids), begins, decoder.sizes[ids], raw, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(offsets) - 1), pa.array(np.diff(begins)), pa.array(same),
                     pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids.astype(np.int32)))],
                    names=["doc_id", "n_tokens", "round_trip", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens long, round_trip boolean, ids array<int>")


def _same(decoded: np.ndarray, begins: np.ndarray, sizes: np.ndarray, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each decoded text, without its first space, equals the original bytes."""
    ends = np.concatenate([[0], np.cumsum(sizes)])[begins]
    lengths, filled = np.diff(offsets), np.diff(ends) > 0
    same = (np.diff(ends) - filled) == lengths
    text = np.repeat(np.arange(len(lengths)), np.where(same, lengths, 0))
    left = decoded[_gather(ends[:-1] + filled, np.where(same, lengths, 0))]
    right = raw[_gather(offsets[:-1], np.where(same, lengths, 0))]
    same[text[left != right]] = False
    return same
