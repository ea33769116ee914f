"""Remove passages that already occur in an earlier document, byte for byte.

A byte goes if it lies in a run of `size` bytes that also starts in a document
with a smaller id. Only a sparse suffix array is built: every run of that
length is led by one of its short substrings, the one with the smallest hash,
so equal runs have equal leads at equal places. Texts are cut into regions
that share a lead (about one per 17 bytes). Leads found only once in the
corpus cannot repeat and are dropped first. The other regions are
range-partitioned by their leads with splitters from a random sample. Each
bucket sorts its suffixes by multikey quicksort, eight bytes at a time, and marks
those whose first `size` bytes an earlier document has too. Equal leads never
fall on two sides of a splitter, so no comparison crosses a boundary. Of regions
that one task reads twice, only the first copy travels; these are told by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.storage import stored
from tallybook.llm.words import PARTS, TextBlock, blocks, byte_set, mix, whole_parts

#: Bits that tell repeated leads from single ones: 2**28, 32 MB. Full bits only let more regions through.
_FILTER_BITS = 28
_ANY_BYTE = byte_set()
_BUFFER = 400_000
#: Texts are cut into regions in blocks of this size: every byte takes about 150 bytes of working memory.
_BLOCK_BYTES = 1 << 19
#: Text for each part of the regions. A larger corpus has each range of leads dealt over several parts.
_PART_BYTES = 1 << 24


@dataclass
class Regions:
    """Runs of neighbouring suffixes with a common lead.

    text: index of the text; begins: first suffix; counts: number of
    suffixes; leads: position of the lead; keys: hash of the lead.
    """

    text: np.ndarray
    begins: np.ndarray
    counts: np.ndarray
    leads: np.ndarray
    keys: np.ndarray


def _regions(block: TextBlock, size: int) -> Regions:
    data, offsets = block.data, block.offsets
    width = 1 << int(np.log2(size * 2 // 3))  # leads per suffix, a power of two plus one
    lead = size - width
    n = len(data) - size + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Regions(none, none, none, none, none.astype(np.uint64))
    at = np.arange(len(data) - lead + 1)
    hashes = block.span_hashes(at, at + lead)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reach = 1
    while reach < width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:-1], least[1:])[:n]
    leads = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, dtype=np.int64)
    long = np.diff(offsets) >= size
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, (offsets[1:] - size + 1)[long], -1)
    valid = np.flatnonzero(np.cumsum(inside)[:n] > 0)
    if not len(valid):
        return _regions(TextBlock(data[:0], np.zeros(1, np.int64), _ANY_BYTE), size)
    fresh = np.r_[True, (leads[valid[1:]] != leads[valid[:-1]]) | (valid[1:] != valid[:-1] + 1)]
    text = np.searchsorted(offsets, valid, side="right") - 1
    fresh[1:] |= text[1:] != text[:-1]
    first = np.flatnonzero(fresh)
    begins = valid[first]
    return Regions(text[first], begins, np.diff(np.r_[first, len(valid)]), leads[begins], hashes[leads[begins]])


def _pieces(column: pa.Array, size: int, block_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, bytes of it left of the block, bytes, offsets.

    A longer text comes in pieces that overlap by size - 1 bytes, so each of its suffixes is in one of them.
    """
    for row, raw, offsets in blocks(column, block_bytes):
        if len(raw) <= block_bytes + size:
            yield row, 0, raw, offsets
            continue
        for at in range(0, len(raw) - size + 1, block_bytes):
            piece = raw[at : at + block_bytes + size - 1]
            yield row, at, piece, np.array([0, len(piece)])


def _spans_joined(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after another; some at a time, since positions take eight times their space."""
    joined = [np.zeros(0, np.uint8)]
    for low in range(0, len(starts), 10_000):
        n = lengths[low : low + 10_000]
        joined.append(data[np.arange(n.sum()) + np.repeat(starts[low : low + 10_000] - np.cumsum(n) + n, n)])
    return np.concatenate(joined)


def _block(raw: np.ndarray, offsets: np.ndarray) -> TextBlock:
    return TextBlock(raw, offsets, _ANY_BYTE, lower=False)


def _filter_slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def repeated_leads(docs: DataFrame, size: int, block_bytes: int = _BLOCK_BYTES) -> np.ndarray:
    """A bitmap over hash prefixes of all leads that occur more than once in the corpus."""
    shift = np.uint64(64 - 12 - 32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, _, raw, offsets in _pieces(batch["text"], size, block_bytes):
                held.append(_regions(_block(raw, offsets), size).keys >> shift)
                n += len(held[-1])
                if n > 10 * _BUFFER:
                    yield cut(np.sort(np.concatenate(held)))
                    held, n = [], 0
        if n:
            yield cut(np.sort(np.concatenate(held)))

    def cut(keys: np.ndarray) -> pa.RecordBatch:
        bounds = np.searchsorted(keys >> np.uint64(32), np.arange(PARTS + 1, dtype=np.uint64))
        low = keys.astype(np.uint32)
        some = np.flatnonzero(np.diff(bounds))
        return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([low[bounds[p] : bounds[p + 1]].tobytes() for p in some])], names=["part", "keys"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (keys,) in whole_parts(batches):
            ordered = np.sort(np.frombuffer(keys, np.uint32))
            again = ordered[1:][ordered[1:] == ordered[:-1]]
            bits = np.zeros(1 << (_FILTER_BITS - 12), dtype=bool)
            bits[again >> np.uint32(32 - _FILTER_BITS + 12)] = True
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()])], names=["part", "bits"])

    found = np.zeros((PARTS, 1 << (_FILTER_BITS - 15)), dtype=np.uint8)
    marked = (docs.select("text").mapInArrow(deal, "part int, keys binary").repartition("part").sortWithinPartitions("part")
              .mapInArrow(mark, "part int, bits binary"))
    for row in marked.toLocalIterator():
        found[row["part"]] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return found.ravel()


def _leads(data: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The leads that begin at the positions, as fixed-size byte strings."""
    lead = size - (1 << int(np.log2(size * 2 // 3)))
    return data[at[:, None] + np.arange(lead)].view(f"S{lead}").ravel()


def _splitters(docs: DataFrame, size: int, share: float, block_bytes: int) -> np.ndarray:
    """Leads that cut the suffixes into up to PARTS ranges of like size, from a random share of the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, raw, offsets in _pieces(batch["text"], size, block_bytes):
                found = _leads(raw, _regions(_block(raw, offsets), size).leads[::8], size)
                yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], names=["leads"])

    lead = _leads(np.zeros(0, np.uint8), np.zeros(0, np.int64), size).dtype
    sampled = docs.select("text").sample(share, seed=1).mapInArrow(run, "leads binary").toArrow()["leads"]
    leads = np.sort(np.frombuffer(b"".join(sampled.to_pylist()), lead))
    return np.unique(leads[np.linspace(0, len(leads) - 1, min(PARTS, len(leads))).astype(np.int64)]) if len(leads) else leads


def _merged(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint spans ordered by document and start: their documents, and start and end in two columns."""
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order], ends[order]
    number = np.cumsum(np.r_[0, docs[1:] != docs[:-1]])
    far = np.int64(1) << 40  # keeps documents apart in one running maximum
    reach = np.maximum.accumulate(ends + number * far) - number * far
    fresh = np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] > reach[:-1])]
    first = np.flatnonzero(fresh)
    last = np.r_[first[1:], len(docs)] - 1
    return docs[first], np.column_stack([starts[first], reach[last]])


def _by_document(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, parts: int) -> list[pa.Array]:
    """Spans packed into one row per part of the documents (by hash of their id): part, documents, spans."""
    docs, spans = _merged(docs, starts, ends)
    part = (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    docs, spans = docs[order], spans[order]
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    some = np.flatnonzero(np.diff(bounds))
    cuts = [slice(bounds[p], bounds[p + 1]) for p in some]
    return [pa.array(some.astype(np.int32)), pa.array([docs[c].tobytes() for c in cuts]), pa.array([spans[c].tobytes() for c in cuts])]


def _one_row_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All spans of each document, from packed rows sorted by part."""
    for _, (ids, pairs) in whole_parts(batches):
        starts, ends = np.frombuffer(pairs, np.int64).reshape(-1, 2).T
        docs, spans = _merged(np.frombuffer(ids, np.int64), starts, ends)
        begins = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
        cuts = zip(begins, np.r_[begins[1:], len(docs)], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(docs[begins]), pa.array([spans[a:b].tobytes() for a, b in cuts])], names=["doc_id", "spans"])


def repeated_spans(docs: DataFrame, size: int = 50, sample_docs: int = 2000, block_bytes: int = _BLOCK_BYTES, part_bytes: int = _PART_BYTES) -> DataFrame:
    """Byte spans to remove: doc_id and spans (disjoint pairs of 64-bit start and end), one row for each document that has any.

    About sample_docs documents, drawn at random, set where the ranges of leads are cut. The number of parts
    follows the corpus, one for each part_bytes of text but never fewer than the ranges.
    """
    n_docs, n_bytes = docs.select(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    share = min(1.0, sample_docs / max(1, n_docs))
    shared, splitters = repeated_leads(docs, size, block_bytes), _splitters(docs, size, share, block_bytes)
    fan = -(-max(1, n_bytes) // (part_bytes * PARTS))  # parts for each range; equal leads have equal hashes and so stay together
    parts = PARTS * fan
    columns, packed = ["part", "docs", "begins", "counts", "bytes"], ["part", "docs", "spans"]

    def send(found: list[tuple[np.ndarray, ...]], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Regions equal to one of an earlier document of this task are settled here; the rest goes to its range."""
        ids, begins, counts, prints, part = (np.concatenate(x) for x in zip(*found, strict=True))
        data = np.concatenate(texts)
        lengths = counts + size - 1
        starts = np.cumsum(lengths) - lengths
        order = np.lexsort((ids, prints))
        fresh = np.r_[True, prints[order][1:] != prints[order][:-1]]
        first = np.repeat(ids[order][fresh], np.diff(np.r_[np.flatnonzero(fresh), len(order)]))
        settled = np.zeros(len(ids), dtype=bool)
        settled[order] = first < ids[order]
        if settled.any():
            known = _by_document(ids[settled], begins[settled], begins[settled] + lengths[settled], parts)
            empty = pa.array([b""] * len(known[0]))
            yield pa.RecordBatch.from_arrays([*known, empty, empty], names=columns)
        rest = np.flatnonzero(~settled)
        rest = rest[np.argsort(part[rest], kind="stable")]
        bounds = np.searchsorted(part[rest], np.arange(parts + 1))
        n = lengths[rest]
        data = _spans_joined(data, starts[rest], n)
        ends = np.r_[0, np.cumsum(n)]
        some = np.flatnonzero(np.diff(bounds))
        cuts = [(bounds[p], bounds[p + 1]) for p in some]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some.astype(np.int32)), *(pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (ids[rest], begins[rest], counts[rest].astype(np.uint8))),
             pa.array([data[ends[a] : ends[b]].tobytes() for a, b in cuts], pa.binary())], names=columns)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts, n = [], [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, before, raw, offsets in _pieces(batch["text"], size, block_bytes):
                block = _block(raw, offsets)
                r = _regions(block, size)
                slot = _filter_slot(r.keys)
                keep = np.flatnonzero((shared[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1)
                if not len(keep):
                    continue
                begins, lengths = r.begins[keep], r.counts[keep] + size - 1
                reach = np.searchsorted(splitters, _leads(raw, r.leads[keep], size), side="right") % PARTS
                part = reach * fan + (mix(r.keys[keep]) % np.uint64(fan)).astype(np.int64)
                texts.append(_spans_joined(raw, begins, lengths))
                found.append((ids[row + r.text[keep]], before + begins - offsets[r.text[keep]], r.counts[keep], block.span_hashes(begins, begins + lengths), part))
                n += len(keep)
                if n > _BUFFER:
                    yield from send(found, texts)
                    found, texts, n = [], [], 0
        if n:
            yield from send(found, texts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def settled() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = np.array([c.as_py() == b"" for c in batch["counts"]], dtype=bool)
                if known.any():
                    rows = batch.filter(pa.array(known))
                    done.append(pa.RecordBatch.from_arrays([rows["part"], rows["docs"], rows["begins"]], names=packed))
                yield batch.filter(pa.array(~known))

        done: list[pa.RecordBatch] = []
        for _, (ids, begins, counts, text) in whole_parts(settled()):
            yield from done
            done.clear()
            spans = _later_suffixes(np.frombuffer(ids, np.int64), np.frombuffer(begins, np.int64), np.frombuffer(counts, np.uint8).astype(np.int64), np.frombuffer(text, np.uint8), size)
            if len(spans[0]):
                held.append(spans)
                n += len(spans[0])
            if n > _BUFFER:
                yield pa.RecordBatch.from_arrays(_by_document(*(np.concatenate(x) for x in zip(*held, strict=True)), parts), names=packed)
                held, n = [], 0
        yield from done
        if n:
            yield pa.RecordBatch.from_arrays(_by_document(*(np.concatenate(x) for x in zip(*held, strict=True)), parts), names=packed)

    return (docs.select("doc_id", "text").mapInArrow(deal, "part int, docs binary, begins binary, counts binary, bytes binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(compare, "part int, docs binary, spans binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(_one_row_each, "doc_id long, spans binary"))


def sorted_suffixes(text: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at the positions by their first `size` (8 or more) bytes, and where in it each run of equal ones begins.

    A multikey quicksort: all are ordered by eight bytes, then only those still tied by the next eight.
    """
    if not len(at):
        return at, at
    eights = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))  # the eight bytes from every position, as a number
    key = eights[at].astype(np.uint64)
    order = np.argsort(key)
    fresh = np.r_[True, np.diff(key[order]) != 0]
    for depth in [*range(8, size - 8, 8), size - 8]:
        lengths = np.diff(np.r_[np.flatnonzero(fresh), len(at)])
        tied = np.flatnonzero(np.repeat(lengths > 1, lengths))
        if not len(tied):
            break
        key = eights[at[order[tied]] + depth].astype(np.uint64)
        run = np.cumsum(fresh[tied]) - 1
        apart = np.zeros(run[-1] + 1, dtype=bool)
        apart[run[1:][(key[1:] != key[:-1]) & (run[1:] == run[:-1])]] = True
        mixed = np.flatnonzero(apart[run])  # runs that agree in these bytes need no sorting
        sort = mixed[np.lexsort((key[mixed], run[mixed]))]
        order[tied[mixed]], key[mixed] = order[tied[sort]], key[sort]
        fresh[tied[1:]] |= key[1:] != key[:-1]
    return order, np.flatnonzero(fresh)


def _later_suffixes(ids: np.ndarray, begins: np.ndarray, counts: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (doc, start, end) of the suffixes whose first `size` bytes an earlier document has too."""
    lengths = counts + size - 1
    starts = np.cumsum(lengths) - lengths
    region = np.repeat(np.arange(len(ids)), counts)
    nth = np.arange(len(region)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[region] + nth
    order, fresh = sorted_suffixes(text, at, size)
    if not len(order):
        return ids[:0], begins[:0], begins[:0]
    owner = ids[region]
    least = np.minimum.reduceat(owner[order], fresh)
    later = np.zeros(len(order), dtype=bool)
    later[order] = np.repeat(least, np.diff(np.r_[fresh, len(order)])) < owner[order]
    region, nth = region[later], nth[later]
    if not len(region):
        return ids[:0], begins[:0], begins[:0]
    run = np.r_[True, (region[1:] != region[:-1]) | (nth[1:] != nth[:-1] + 1)]
    first = np.flatnonzero(run)
    last = np.r_[first[1:], len(region)] - 1
    return ids[region[first]], begins[region[first]] + nth[first], begins[region[first]] + nth[last] + size


def remove_repeats(docs: DataFrame, size: int = 50, whole_characters: bool = False, keep_columns: list[str] | None = None) -> DataFrame:
    """Every document without the passages that earlier ones have.

    Returns keep_columns (default doc_id) with n_bytes, n_removed, n_spans,
    kept_sha256 and kept; where names clash these win. kept is binary, since a
    span may cut a character in two; with whole_characters such a character
    stays. NULL and empty texts have no bytes. Rows without a doc_id are left
    out; rows that repeat one lose the same spans.
    """
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    carried = [c for c in keep_columns or ["doc_id"] if c not in names]
    docs = docs.filter("doc_id IS NOT NULL")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("_text")
    key = F.col("doc_id").cast("long").alias("_doc")
    spans = stored(repeated_spans(docs.select(key.alias("doc_id"), text.alias("text")), size), "spans").toDF("_doc", "_spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in names]
            for text, spans in zip(batch["_text"], batch["_spans"].to_pylist(), strict=True):
                data, removed, kept, at = text.as_buffer().to_pybytes() if text.as_buffer() else b"", 0, [], 0
                found = np.frombuffer(spans or b"", np.int64).reshape(-1, 2).tolist()
                for a, b in found:
                    if whole_characters:
                        while a < b and data[a] & 0xC0 == 0x80:
                            a += 1
                        while a < b < len(data) and data[b] & 0xC0 == 0x80:
                            b -= 1
                    kept.append(data[at:a])
                    removed, at = removed + b - a, b
                rest = b"".join([*kept, data[at:]])
                for column, value in zip(out, (len(data), removed, len(found), hashlib.sha256(rest).hexdigest(), rest), strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), *(pa.array(x, k) for x, k in zip(out, kinds, strict=True))], names=[*carried, *names])

    rows = docs.select(*[F.col(f"`{c}`") for c in carried if c != "text"], *([F.lit("").alias("text")] if "text" in carried else []), key, text)
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carried)
    return (rows.join(spans, "_doc", "left")
            .mapInArrow(run, f"{kinds}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
