"""Exact similarity join of documents on word shingles, with adaptive multi-match prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. With all shingles in one global order, rarest first, documents that
link share a shingle within their prefixes, and k shingles within prefixes
longer by k - 1. A document whose prefix holds frequent shingles would meet
many candidates; its prefix is lengthened in step with that estimated cost and
a pair must then share more of it before its whole sets are compared.

Steps: fold documents with equal sets into one; count the shingles of those
left; join prefixes into cells of documents that could link; compare within
cells. Large cells are cut into blocks, every pair of blocks being a task of
its own, and each task returns one row per document, never one per pair.

Every step makes the shingles anew from the texts, which costs less than the
disk to keep them. Only repeated ones are passed on: a shingle of a single
document adds to the size of its set and to nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.components import connected_components
from tallybook.llm.storage import stored
from tallybook.llm.words import NON_SPACE, PARTS, TextBlock, blocks, mix, shingle_sets, whole_parts

#: A token is a frequency class (5 bits) followed by 45 bits of the shingle's hash: sorting tokens puts rare shingles first.
HASH_BITS = np.uint64(45)
_HASH_MASK = np.uint64((1 << 45) - 1)
#: Texts sorted at once; their number within a block takes the 14 bits that tokens leave.
_TEXTS = 1 << 14
#: Shingles gathered by a task before it passes them on.
_BUFFER = 4_000_000
#: Bits of the bitmaps that tell tasks which documents to read: 16 MB.
_SLOTS = 1 << 27


@dataclass(frozen=True)
class Similarity:
    """Two sets link if percent * union <= 100 * intersection.

    shingle: words in a shingle. known_shingles: how many frequent shingles
    all tasks are told with their frequency; of the others they only know
    whether they repeat, which costs time but no link. most_matches: largest number of shared prefix shingles asked for.
    block_docs, block_shingles: size of a block of documents compared at once.
    """

    shingle: int = 5
    percent: int = 75
    known_shingles: int = 1 << 19
    most_matches: int = 8
    block_docs: int = 1000
    block_shingles: int = 2_000_000


def _deal(keys: np.ndarray, docs: np.ndarray | None, shift: int) -> pa.RecordBatch:
    """One row per part of the keys (their bits from `shift` on), with the keys and documents as bytes."""
    order = np.argsort(keys) if docs is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    bounds = np.searchsorted(keys >> np.uint64(shift), np.arange(PARTS + 1, dtype=np.uint64))
    some = np.flatnonzero(np.diff(bounds))
    cuts = [slice(bounds[p], bounds[p + 1]) for p in some]
    if order is None:  # the part stands for the high bits
        low = (keys & np.uint64((1 << shift) - 1)).astype(np.uint32)
        return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([low[c].tobytes() for c in cuts])], names=["part", "keys"])
    docs = docs[order]
    return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([keys[c].tobytes() for c in cuts]),
                                       pa.array([docs[c].tobytes() for c in cuts])], names=["part", "keys", "docs"])


@dataclass(frozen=True)
class Frequencies:
    """How often shingles occur, in bounded memory.

    keys, classes: first 40 bits of the most frequent shingles' hashes, in
    order, and the binary logarithm of their counts. repeated: a bitmap over
    28 bits of the hash, set for every shingle in more than one document; a
    unique shingle that shares its bit counts as repeated.
    """

    keys: np.ndarray
    classes: np.ndarray
    repeated: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Frequency class of every shingle: 0 for unique ones."""
        short = hashes >> np.uint64(24)
        slot = (short >> np.uint64(12)).astype(np.int64)
        out = ((self.repeated[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1).astype(np.uint64)
        again = np.flatnonzero(out)
        if len(self.keys) and len(again):
            at = np.minimum(np.searchsorted(self.keys, short[again]), len(self.keys) - 1)
            hit = self.keys[at] == short[again]
            out[again[hit]] = self.classes[at[hit]]
        return out


def _chosen(batch: pa.RecordBatch, wanted: np.ndarray) -> pa.RecordBatch:
    """The rows whose slot is set in the bitmap."""
    slot = batch["slot"].to_numpy()
    return batch.filter(pa.array((wanted[slot >> 3] >> (slot & 7)) & 1 == 1))


def shingle_frequencies(docs: DataFrame, rule: Similarity, wanted: np.ndarray) -> Frequencies:
    """Count all shingles of the wanted documents.

    Hashes spread evenly over the parts, so each part keeps its most frequent
    ones up to an equal quota.
    """
    quota = max(1, rule.known_shingles // PARTS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, raw, offsets in blocks(_chosen(batch, wanted)["text"]):
                held.append(shingle_sets(TextBlock(raw, offsets, NON_SPACE), rule.shingle)[1] >> np.uint64(24))
                n += len(held[-1])
                if n >= _BUFFER:
                    yield _deal(np.concatenate(held), None, 28)
                    held, n = [], 0
        if n:
            yield _deal(np.concatenate(held), None, 28)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (keys,) in whole_parts(batches):
            ordered = np.sort(np.frombuffer(keys, np.uint32))
            begins = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
            n = np.diff(np.r_[begins, len(ordered)])
            often = np.flatnonzero(n > 1)
            bits = np.zeros(1 << 16, dtype=bool)
            bits[ordered[begins[often]] >> np.uint32(12)] = True
            often = np.sort(often[np.argsort(-n[often], kind="stable")[:quota]])
            classes = np.minimum(np.log2(n[often]), 31).astype(np.uint8)
            full = ordered[begins[often]].astype(np.uint64) | np.uint64(part << 28)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([full.tobytes()]), pa.array([classes.tobytes()]),
                                              pa.array([np.packbits(bits).tobytes()])], names=["part", "keys", "classes", "bits"])

    counted = (docs.select("text", "slot").mapInArrow(deal, "part int, keys binary").repartition("part").sortWithinPartitions("part")
               .mapInArrow(count, "part int, keys binary, classes binary, bits binary"))
    keys, classes, repeated = [b""] * PARTS, [b""] * PARTS, np.zeros((PARTS, 1 << 13), dtype=np.uint8)
    for row in stored(counted, "frequencies").toLocalIterator():
        keys[row["part"]], classes[row["part"]] = bytes(row["keys"]), bytes(row["classes"])
        repeated[row["part"]] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return Frequencies(np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(classes), np.uint8), repeated.ravel())


def _signatures(rule: Similarity):
    """Rows (doc_id, n, first, second): size and a 128-bit signature of every set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in blocks(batch["text"]):
                text, hashes = shingle_sets(TextBlock(raw, offsets, NON_SPACE), rule.shingle)
                begins = np.searchsorted(text, np.arange(len(offsets)))
                signature = []
                for values in (mix(hashes), mix(hashes ^ np.uint64(0x5851F42D4C957F2D))):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
                    signature.append(pa.array((sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(offsets) - 1), pa.array(np.diff(begins)), *signature],
                                                 names=["doc_id", "n", "first", "second"])

    return run


def _tokens(raw: np.ndarray, offsets: np.ndarray, known: Frequencies, rule: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts, rarest first within each; where each text's tokens begin."""
    text, hashes = shingle_sets(TextBlock(raw, offsets, NON_SPACE), rule.shingle)
    n = len(offsets) - 1
    begins = np.searchsorted(text, np.arange(n + 1))
    tokens = (known.of(hashes) << HASH_BITS) | (hashes & _HASH_MASK)
    for low in range(0, n, _TEXTS):
        part = slice(begins[low], begins[min(low + _TEXTS, n)])
        keyed = np.sort(((text[part] - low).astype(np.uint64) << np.uint64(50)) | tokens[part])
        tokens[part] = keyed & np.uint64((1 << 50) - 1)
    return tokens, begins


def _least_shared(sizes: np.ndarray, rule: Similarity) -> np.ndarray:
    """Shingles that a set of each size shares with any set it links to, at least."""
    return -(-rule.percent * sizes // 100)


def _document_tokens(known: Frequencies, rule: Similarity, wanted: np.ndarray, prefixes: bool):
    """Rows (doc_id, n, tokens) of the wanted documents: size of the set, and its repeated tokens or those in its prefix.

    A set with fewer repeated tokens than it has to share links with nothing
    and has no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _chosen(batch, wanted)
            for row, raw, offsets in blocks(batch["text"]):
                tokens, begins = _tokens(raw, offsets, known, rule)
                sizes = np.diff(begins)
                again = np.concatenate([np.zeros(1, np.int64), np.cumsum(tokens >> HASH_BITS > 0)])
                n = again[begins[1:]] - again[begins[:-1]]
                least = _least_shared(sizes, rule)
                some = np.flatnonzero((sizes > 0) & (n >= least))
                starts = (begins[1:] - n)[some]
                ends = starts + (n - least + 1)[some] if prefixes else begins[1:][some]
                cut = [tokens[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row + some)), pa.array(sizes[some]), pa.array(cut, pa.binary())],
                                                 names=["doc_id", "n", "tokens"])

    return run


def _prefix_links(docs: DataFrame, prefixes: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Links (a, b) that connect all documents whose prefixes share a token, through the smallest id that has it.

    prefixes makes rows (doc_id, n, tokens) from those of the documents.

    A task links its own documents first and passes on one document per
    token, so a token of very many documents stays small.
    """

    def stars(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.lexsort((docs, keys))
        keys, docs = keys[order], docs[order]
        begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        centre = np.repeat(docs[begins], np.diff(np.r_[begins, len(keys)]))
        links = np.unique(np.column_stack([centre, docs])[centre != docs], axis=0)
        return keys[begins], docs[begins], links

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, n = [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, docs, links = stars(np.concatenate(held), np.concatenate(ids))
            out = _deal(keys & _HASH_MASK, docs, 33)
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array([b""] * out.num_rows)], names=["part", "keys", "docs", "links"])
            if len(links):
                yield pa.RecordBatch.from_arrays([pa.array([int(links[0, 0]) % PARTS], pa.int32()), pa.array([b""]), pa.array([b""]),
                                                  pa.array([links.tobytes()])], names=["part", "keys", "docs", "links"])

        for batch in prefixes(batches):
            for doc, tokens in zip(batch["doc_id"].to_pylist(), batch["tokens"].to_pylist(), strict=True):
                held.append(np.frombuffer(tokens, np.uint64))
                ids.append(np.full(len(held[-1]), doc, dtype=np.int64))
                n += len(held[-1])
                if n >= _BUFFER:
                    yield from flush()
                    held, ids, n = [], [], 0
        if n:
            yield from flush()

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for _, (keys, docs, links) in whole_parts(batches):
            held += [stars(np.frombuffer(keys, np.uint64), np.frombuffer(docs, np.int64))[2], np.frombuffer(links, np.int64).reshape(-1, 2)]
            n += len(held[-1]) + len(held[-2])
            if n >= _BUFFER // 4:
                held = [np.unique(np.concatenate(held), axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(held[0][:, 0]), pa.array(held[0][:, 1])], names=["a", "b"])
                held, n = [], 0
        if held:
            links = np.unique(np.concatenate(held), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return (docs.mapInArrow(near, "part int, keys binary, docs binary, links binary")
            .repartition("part").sortWithinPartitions("part").mapInArrow(far, "a long, b long"))


def _compare(rule: Similarity):
    """Links within a group of documents: doc_id, root (smallest id it is connected to here), n_links.

    In a group made of two blocks only pairs across them are compared; each
    block on its own is another group.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
        block, left, right = table["block"].to_numpy(), table["left"][0].as_py(), table["right"][0].as_py()
        parts = [np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()]
        sizes = np.array([len(p) for p in parts])
        starts = np.cumsum(sizes) - sizes
        tokens, which = np.unique(np.concatenate(parts), return_inverse=True)
        whole = table["n"].to_numpy()  # with the tokens that no other document has, which would come first
        least = _least_shared(whole, rule)
        base = sizes - least + 1
        places = np.arange(len(which)) - np.repeat(starts, sizes)
        cost = np.bincount(np.repeat(np.arange(len(ids)), sizes), minlength=len(ids),
                           weights=np.where(places < np.repeat(base, sizes), 2.0 ** (tokens[which] >> HASH_BITS).astype(float) - 1, 0))
        matches = np.clip(1 + np.log2(1 + cost / base).astype(np.int64), 1, np.minimum(rule.most_matches, least))
        prefix = base + matches - 1
        in_prefix = places < np.repeat(prefix, sizes)
        head = which[in_prefix]
        head_starts = np.cumsum(prefix) - prefix
        marked, root, links = np.zeros(len(tokens), dtype=bool), np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
        for i in range(len(ids) - 1):
            marked[head[head_starts[i] : head_starts[i] + prefix[i]]] = True
            shared = np.add.reduceat(marked[head[head_starts[i + 1] :]], head_starts[i + 1 :] - head_starts[i + 1], dtype=np.int64)
            marked[head[head_starts[i] : head_starts[i] + prefix[i]]] = False
            rest = np.arange(i + 1, len(ids))
            able = (shared >= np.minimum(matches[i], matches[i + 1 :])) & (sizes[i + 1 :] >= least[i]) & (sizes[i] >= least[i + 1 :])
            if left != right:
                able &= block[i + 1 :] != block[i]
            rest = rest[able]
            if not len(rest):
                continue
            marked[which[starts[i] : starts[i] + sizes[i]]] = True
            n = sizes[rest]
            ends = np.cumsum(n)
            at = np.arange(ends[-1]) + np.repeat(starts[rest] - ends + n, n)
            common = np.add.reduceat(marked[which[at]], ends - n, dtype=np.int64)
            marked[which[starts[i] : starts[i] + sizes[i]]] = False
            linked = rest[100 * common >= rule.percent * (whole[i] + whole[rest] - common)]
            if len(linked):
                links[i] += copies[linked].sum()
                links[linked] += copies[i]
                joined = np.unique(root[np.append(linked, i)])
                root[np.isin(root, joined)] = joined[0]
        return pa.table({"doc_id": ids, "root": ids[root], "n_links": links})

    return run


def _slot() -> Column:
    """A document's place in the bitmaps that tell tasks which documents to read."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS))


def _slots(docs: DataFrame) -> np.ndarray:
    """Bitmap of the documents' slots; others that share a slot are read with them."""
    bits = (docs.select(_slot().alias("slot"))
            .groupBy(F.expr("bitmap_bucket_number(slot + 1)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot + 1))").alias("bits")))
    wanted = np.zeros(_SLOTS // 8, dtype=np.uint8)
    for r in bits.toLocalIterator():  # buckets count from 1
        wanted[(r["bucket"] - 1) * 4096 : r["bucket"] * 4096] = np.frombuffer(bytes(r["bits"]), np.uint8)
    return wanted


def similar_documents(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Link all similar documents: doc_id, n_shingles, component_id, n_links.

    component_id is the smallest doc_id reachable through links, the document
    itself included; n_links counts the other documents it links to, copies
    too. NULL and blank texts have no shingles and link with nothing. Rows
    without a doc_id are left out; rows that repeat a doc_id count as copies
    of a text. Other columns are ignored.
    """
    rows = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(rows.mapInArrow(_signatures(rule), "doc_id long, n long, first long, second long"), "signatures")
    classes = stored(sets.filter("n > 0").groupBy("n", "first", "second").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "classes")
    rows = rows.withColumn("slot", _slot())
    wanted = _slots(classes)
    known = shingle_frequencies(rows, rule, wanted)
    cells = connected_components(stored(_prefix_links(rows, _document_tokens(known, rule, wanted, prefixes=True)), "prefix_links"))

    members = cells.toDF("doc_id", "cell").join(classes.select("doc_id", "copies", F.col("n").alias("size")), "doc_id")
    load = members.groupBy("cell").agg(F.greatest(F.ceil(F.count("*") / rule.block_docs), F.ceil(F.sum("size") / rule.block_shingles)).cast("int").alias("n_blocks"))
    members = stored(members.join(load, "cell").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")), "cells")
    again = rows.mapInArrow(_document_tokens(known, rule, _slots(members), prefixes=False), "doc_id long, n long, tokens binary")
    pairs = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("left"), F.greatest("block", other).alias("right")))
    found = stored(members.join(again, "doc_id").withColumn("pair", F.explode(pairs))
                   .select("cell", "doc_id", "copies", "block", "n", "tokens", "pair.left", "pair.right")
                   .groupBy("cell", "left", "right").applyInArrow(_compare(rule), "doc_id long, root long, n_links long"), "links")

    grouped = connected_components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    smallest = grouped.groupBy("root").agg(F.min("node").alias("component_id"))
    named = grouped.join(smallest, "root").select(F.col("node").alias("class_id"), "component_id")
    counts = found.groupBy(F.col("doc_id").alias("class_id")).agg(F.sum("n_links").alias("n_links"))
    linked = (classes.select("n", "first", "second", F.col("doc_id").alias("class_id"), "copies")
              .join(named, "class_id", "left").join(counts, "class_id", "left"))
    return (sets.select("doc_id", "n", "first", "second").join(linked, ["n", "first", "second"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "class_id", "doc_id").alias("component_id"),
                    (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links")))
