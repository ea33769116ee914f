"""Toxicity scoring with a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reported speech or
anything else. Five small machines, one for each symbol class, read a clause;
their composition is one machine whose final state says what the clause does,
for example "insults somebody" or "denies an insult". A document's score adds
the weights of its matched clauses, so an isolated word in a quotation counts
less than a direct attack.

Which word beginnings are insults and what each kind of clause weighs is
learned from labelled documents; the other word classes are short lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.labels import held_out, training_sample
from tallybook.llm.words import WORD_CHARS, TextBlock, blocks

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

#: Words of each class in English, German, French and Spanish.
WORD_LISTS = {
    THREAT: "kill hurt destroy burn shoot stab beat töten schlagen tuer frapper matar golpear",
    TARGET: "you your yours he she they them du dich dein ihr euch tu toi ton vous votre tú usted ustedes",
    NEGATION: "not never isn aren wasn don nicht kein keine pas jamais nunca",
    REPORT: "said says wrote called claimed reported quoted sagte schrieb disait écrit dijo escribió",
}
_CLAUSE_END = np.zeros(256, dtype=bool)
_CLAUSE_END[list(b".!?;\n")] = True

#: A negation reaches the next three words; state 4 is "denied", 5 "said outright".
_NEGATION_REACH = 3

#: What a clause does; weights are learned around these starting values.
KINDS = {"insult": 1.5, "insult at target": 2.0, "denied insult": 0.5, "reported insult": 0.5,
         "threat at target": 1.5, "denied or reported threat": 0.2}
_KIND_NAMES = list(KINDS)


def _negation_step(state: int, symbol: int) -> int:
    if state == 5:
        return 5
    if symbol in (INSULT, THREAT):
        return 4 if state in (1, 2, 3) else 5
    if symbol == NEGATION:
        return state if state == 4 else _NEGATION_REACH
    return state - 1 if state in (1, 2, 3) else state


def compose() -> tuple[np.ndarray, np.ndarray]:
    """The composed machine: next state by (state, symbol), and the kind of clause of each final state (-1: none)."""
    states = list(product((0, 1), (0, 1), (0, 1), range(6), (0, 1)))
    number = {s: i for i, s in enumerate(states)}
    step = np.zeros((len(states), 6), dtype=np.int64)
    kind = np.full(len(states), -1)
    for (insult, threat, target, negated, report), i in number.items():
        for symbol in range(6):
            step[i, symbol] = number[(insult or int(symbol == INSULT), threat or int(symbol == THREAT),
                                      target or int(symbol == TARGET), _negation_step(negated, symbol),
                                      report or int(symbol == REPORT))]
        if insult:
            kind[i] = 2 if negated == 4 else 3 if report else 1 if target else 0
        elif threat and target:
            kind[i] = 5 if negated == 4 or report else 4
    return step, kind


@dataclass
class Grammar:
    """Insult word beginnings as sorted, disjoint ranges of eight-byte keys, long insult words, and clause weights."""

    low: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    high: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    long_words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.array(list(KINDS.values())))
    bias: float = -3.0


def word_keys(block: TextBlock) -> np.ndarray:
    """The first eight bytes of each word as one big-endian number, padded with zeros."""
    keys = np.zeros(len(block.starts), dtype=np.uint64)
    sizes = block.ends - block.starts
    for i in range(8):
        has = sizes > i
        keys[has] |= block.data[block.starts[has] + i].astype(np.uint64) << np.uint64(56 - 8 * i)
    return keys


def _key(word: str) -> int:
    return int.from_bytes(word.encode()[:8].ljust(8, b"\0"), "big")


_LISTED = sorted((_key(word), symbol) for symbol, words in WORD_LISTS.items() for word in words.split())
_LISTED_KEYS = np.array([k for k, _ in _LISTED], dtype=np.uint64)
_LISTED_SYMBOLS = np.array([s for _, s in _LISTED])


def _within(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    if not len(low):
        return np.zeros(len(values), dtype=bool)
    at = np.searchsorted(low, values, side="right") - 1
    return (at >= 0) & (values <= high[np.maximum(at, 0)])


def symbols(block: TextBlock, grammar: Grammar) -> np.ndarray:
    """The grammar's symbol for every word of the block."""
    keys = word_keys(block)
    at = np.minimum(np.searchsorted(_LISTED_KEYS, keys), len(_LISTED_KEYS) - 1)
    out = np.where(_LISTED_KEYS[at] == keys, _LISTED_SYMBOLS[at], OTHER)
    insult = _within(keys, grammar.low, grammar.high)
    if len(grammar.long_words):
        long = np.flatnonzero(block.ends - block.starts > 8)
        hashes = block.span_hashes(block.starts[long], block.ends[long])
        found = np.minimum(np.searchsorted(grammar.long_words, hashes), len(grammar.long_words) - 1)
        insult[long[grammar.long_words[found] == hashes]] = True
    out[insult] = INSULT
    return out


_STEP, _KIND = compose()


def clause_counts(block: TextBlock, grammar: Grammar) -> np.ndarray:
    """Number of clauses of each kind in every text. Only clauses with an insult or threat are read."""
    counts = np.zeros((len(block), len(KINDS)))
    symbol = symbols(block, grammar)
    core = np.flatnonzero((symbol == INSULT) | (symbol == THREAT))
    if not len(core):
        return counts
    marks = np.flatnonzero(_CLAUSE_END[block.data])
    cuts = np.unique(np.concatenate([np.searchsorted(block.starts, marks), block.first]))
    clauses = np.unique(np.searchsorted(cuts, core, side="right") - 1)
    bounds = np.append(cuts, len(symbol))
    texts = np.searchsorted(block.first, cuts[clauses], side="right") - 1
    lengths = bounds[clauses + 1] - bounds[clauses]
    state = np.zeros(len(clauses), dtype=np.int64)
    for i in range(int(lengths.max())):  # one word of every clause at a time
        going = np.flatnonzero(lengths > i)
        state[going] = _STEP[state[going], symbol[bounds[clauses[going]] + i]]
    kind = _KIND[state]
    np.add.at(counts, (texts[kind >= 0], kind[kind >= 0]), 1)
    return counts


def _pattern_counts(sample: DataFrame) -> DataFrame:
    """Per word beginning (3 to 8 bytes) or whole long word: how many toxic and clean documents contain it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["label"].to_numpy()
            for row, raw, offsets in blocks(batch["text"]):
                block = TextBlock(raw, offsets, WORD_CHARS)
                keys, sizes = word_keys(block), block.ends - block.starts
                text = np.repeat(np.arange(len(block)), block.n_words)
                for size in range(3, 10):
                    has = sizes >= size
                    if size == 9:
                        value = block.span_hashes(block.starts[has], block.ends[has])
                    else:
                        value = keys[has] & ~np.uint64((1 << (64 - 8 * size)) - 1)
                    pairs = np.unique(np.rec.fromarrays([value, text[has]], names="value,text"))
                    if not len(pairs):
                        continue
                    values, at = np.unique(pairs["value"], return_inverse=True)
                    toxic = np.bincount(at, weights=label[row + pairs["text"]], minlength=len(values))
                    total = np.bincount(at, minlength=len(values))
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array(np.full(len(values), size, dtype=np.int32)), "value": pa.array(values.view(np.int64)),
                        "toxic": pa.array(toxic.astype(np.int64)), "clean": pa.array((total - toxic).astype(np.int64))})

    counted = sample.select("text", "label").mapInArrow(count, "size int, value long, toxic long, clean long")
    return counted.groupBy("size", "value").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_grammar(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> Grammar:
    """Learn insult words and clause weights from at most max_rows toxic and max_rows clean documents.

    A word beginning is an insult if toxic documents hold it too often for
    chance (one in a million, were labels dealt at random) and at least twenty
    times as often as clean ones. Without enough labels the grammar keeps its
    starting weights and knows no insults.
    """
    chosen = training_sample(labels, "toxic", max_rows)
    sample = (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("text", "label").persist())
    try:
        sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
        toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
        if not toxic or not clean:
            return Grammar()
        least = max(3, int(np.ceil(np.log(1e-6) / np.log(toxic / (toxic + clean)))))
        rate = F.col("toxic") / toxic / ((F.col("clean") + 0.5) / clean)
        found = _pattern_counts(sample).filter((F.col("toxic") >= least) & (rate >= 20)).collect()
        prefixes = sorted((np.uint64(r["value"] & (2**64 - 1)), r["size"]) for r in found if r["size"] < 9)
        low, high = [], []
        for value, size in prefixes:  # a beginning within a shorter one adds nothing
            if not high or value > high[-1]:
                low.append(value)
                high.append(value | np.uint64((1 << (64 - 8 * size)) - 1))
        grammar = Grammar(np.array(low, np.uint64), np.array(high, np.uint64),
                          np.sort(np.array([r["value"] & (2**64 - 1) for r in found if r["size"] == 9], np.uint64)))
        rows = sample.mapInArrow(_counts_of(grammar, ["label"]), "label int, counts array<double>").toArrow()
        return _fit_weights(grammar, np.log1p(np.array(rows["counts"].to_pylist())), rows["label"].to_numpy())
    finally:
        sample.unpersist()


def _fit_weights(grammar: Grammar, x: np.ndarray, y: np.ndarray) -> Grammar:
    """Logistic regression by Newton's method, drawn towards the starting weights."""
    x = np.hstack([x, np.ones((len(x), 1))])
    start = np.append(np.array(list(KINDS.values())), -3.0)
    w, pull = start.copy(), np.append(np.full(len(KINDS), 1.0), 1e-3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + pull * (w - start)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), gradient)
    return Grammar(grammar.low, grammar.high, grammar.long_words, w[:-1], float(w[-1]))


def _counts_of(grammar: Grammar, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [clause_counts(TextBlock(raw, offsets, WORD_CHARS), grammar) for _, raw, offsets in blocks(batch["text"])]
            if parts:
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(list(np.concatenate(parts)))], names=[*keep, "counts"])

    return run


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1), predicted (score >= 0.5), and clauses by kind.

    NULL and empty texts have no clauses and get the score of such a text.
    Columns other than doc_id and text are ignored.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(_counts_of(grammar, ["doc_id"]), f"doc_id {kind}, counts array<double>")
    total = F.lit(grammar.bias)
    for i, weight in enumerate(grammar.weights):
        total = total + F.lit(float(weight)) * F.log1p(F.col("counts")[i])
    score = 1 / (1 + F.exp(-total))
    clauses = [F.col("counts")[i].cast("long").alias("n_" + name.replace(" ", "_")) for i, name in enumerate(_KIND_NAMES)]
    return (counted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), *clauses)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
            .select("doc_id", "held_out", "score", "predicted", *["n_" + name.replace(" ", "_") for name in _KIND_NAMES]))
