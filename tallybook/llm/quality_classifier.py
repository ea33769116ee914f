"""Quality classifier: random Fourier features, ridge regression, isotonic calibration.

Document statistics (lengths, character shares, repetition) go through random
cosines whose products approximate a Gaussian kernel, so a linear ridge fit on
them draws curved boundaries. Every partition sums its part of the normal
equations; only these sums reach the driver. Scores then pass through an
increasing step function fitted on documents that the ridge fit did not see,
which turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.labels import fold, held_out, training_sample
from tallybook.llm.words import NON_SPACE, TextBlock, blocks, per_text, repeated, run_hashes

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[65:91] = _LETTER[128:] = True
_GROUPS = [np.isin(np.arange(256), list(group)) for group in
           (bytes(range(65, 91)), bytes(range(48, 58)), b"#*$%&|<>@^~\\{}[]_=+", b"!?", b".,;:'\"()-", bytes(range(128, 256)), b"\n")]
N_STATISTICS = 8 + len(_GROUPS)


def statistics(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Document statistics of every text; zeros for an empty text."""
    block = TextBlock(raw, offsets, NON_SPACE)
    n, n_words, n_bytes = len(block), block.n_words, np.diff(offsets)
    text_of_byte = np.repeat(np.arange(n), n_bytes)
    shares = [np.bincount(text_of_byte[group[raw]], minlength=n) / np.maximum(n_bytes, 1) for group in _GROUPS]
    text_of_word = np.repeat(np.arange(n), n_words)
    words = block.word_hashes()
    per_word = np.maximum(n_words, 1)
    _, later = repeated(per_text(text_of_word, words))
    text, starts = block.spans(3)
    _, later3 = repeated(per_text(text, run_hashes(words, starts, 3)))
    same = np.flatnonzero((words[1:] == words[:-1]) & (text_of_word[1:] == text_of_word[:-1]))
    sizes = block.ends - block.starts
    mean = np.bincount(text_of_word, weights=sizes, minlength=n) / per_word
    square = np.bincount(text_of_word, weights=sizes.astype(float) ** 2, minlength=n) / per_word
    plain = _LETTER[block.data[np.maximum(block.ends - 1, 0)]] if len(words) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(n_words), np.log1p(mean), np.sqrt(np.maximum(square - mean**2, 0)) / 10,
        np.bincount(text_of_word[later], minlength=n) / per_word, np.bincount(text[later3], minlength=n) / per_word,
        np.bincount(text_of_word[same], minlength=n) / per_word, np.bincount(text_of_word[plain], minlength=n) / per_word,
        n_words > 0, *shares])


@dataclass
class Model:
    """Scaling, random features, ridge weights and the calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        cosines = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([cosines, np.ones((len(x), 1))])

    def raw_score(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        if not len(self.steps):
            return np.clip(self.raw_score(x), 0, 1)
        return np.interp(self.raw_score(x), self.steps, self.levels)


def isotonic(scores: np.ndarray, labels: np.ndarray, least: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Increasing fit of labels to scores by pooling adjacent violators: mean score and level of each pool."""
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []  # sum of labels, rows, sum of scores
    for score, label in zip(scores[order], labels[order], strict=True):
        pools.append([label, 1, score])
        while len(pools) > 1 and (pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]
                                  or pools[-2][1] < least):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    rows = np.array(pools)
    return rows[:, 2] / rows[:, 1], (rows[:, 0] + 0.5) / (rows[:, 1] + 1)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [statistics(raw, offsets) for _, raw, offsets in blocks(batch["text"])]
            if parts:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(np.concatenate(parts)))], names=["doc_id", "x"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, x array<double>")


def fit(measured: DataFrame, labels: DataFrame, max_rows: int = 20000, n_features: int = 300,
        width: float = 4.0, ridge: float = 1e-3, tasks: int = 16, seed: int = 7) -> Model | None:
    """Fit on at most max_rows documents of either label; None without labelled documents of both kinds.

    measured comes from document_statistics. A quarter of the training rows
    (one fold) is kept for the calibration.
    """
    chosen = training_sample(labels, "quality", max_rows)
    rows = (measured.join(F.broadcast(chosen), "doc_id")
            .select("x", F.col("label").cast("double").alias("y"), (fold(F.col("doc_id")) == 4).alias("calibrate")).persist())
    try:
        fitting = rows.filter("not calibrate")
        moments = fitting.select(*[F.expr(f"avg(x[{i}])") for i in range(N_STATISTICS)],
                                 *[F.expr(f"stddev_pop(x[{i}])") for i in range(N_STATISTICS)], F.min("y"), F.max("y")).first()
        if moments[-1] is None or moments[-1] == moments[-2]:
            return None
        random = np.random.default_rng(seed)
        model = Model(np.array(moments[:N_STATISTICS]), np.maximum(np.array(moments[N_STATISTICS:-2]), 1e-3),
                      random.normal(size=(N_STATISTICS, n_features)) / width, random.uniform(0, 2 * np.pi, n_features),
                      np.zeros(n_features + 1), np.zeros(0), np.zeros(0))

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n_features + 1, n_features + 2))
            for batch in batches:
                if batch.num_rows:
                    z = model.features(np.array(batch["x"].to_pylist()))
                    total += z.T @ np.column_stack([z, batch["y"].to_numpy()])
            yield pa.RecordBatch.from_pydict({"part": pa.array([total.tobytes()])})

        parts = fitting.select("x", "y").coalesce(tasks).mapInArrow(sums, "part binary").toLocalIterator()
        total = sum(np.frombuffer(bytes(p["part"])).reshape(n_features + 1, -1) for p in parts)
        penalty = np.eye(n_features + 1) * ridge * max(total[-1, -2], 1)
        penalty[-1, -1] = 0
        model.weights = np.linalg.solve(total[:, :-1] + penalty / n_features + 1e-9 * np.eye(n_features + 1), total[:, -1])
        rest = rows.filter("calibrate").select("x", "y").toArrow()
        if rest.num_rows >= 20:
            model.steps, model.levels = isotonic(model.raw_score(np.array(rest["x"].to_pylist())), rest["y"].to_numpy())
        return model
    finally:
        rows.unpersist()


def score_quality(measured: DataFrame, model: Model | None, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher for better texts) and predicted (score >= threshold).

    Without a model every document scores 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch["x"].to_pylist()).reshape(-1, N_STATISTICS)
            score = model.probability(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], names=["doc_id", "score"])

    kind = measured.schema["doc_id"].dataType.simpleString()
    return (measured.mapInArrow(run, f"doc_id {kind}, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
