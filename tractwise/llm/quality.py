"""Text quality scored by a factorisation machine.

Features are the hashed words of a text, statistics of its structure (kinds of characters, word
and line lengths, repetition) and its size.  Besides a weight, every feature has a short factor
vector; the products of these vectors weigh all pairs of features.  By the sum-of-squares identity

    sum over pairs <v_i, v_j> x_i x_j  =  1/2 sum over factors ((sum v x)^2 - sum (v x)^2)

a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractwise.llm.words import Words, between_spaces, buffers, slices

BUCKET_BITS = 16
FACTORS = 4
#: Most labelled texts to fit on (those with the smallest hash of their id).
TRAIN_ROWS = 6_000
#: Most words of one text that the fit looks at, spread evenly over it; scoring reads all words.
TRAIN_WORDS = 2_000


def _character_kinds() -> np.ndarray:
    """Byte value to kind: upper, lower, digit, sentence mark, other sign, bar, line end, space."""
    kinds = np.zeros((256, 8), np.float32)
    for b in range(0x21, 0x7F):
        c = chr(b)
        kinds[b, 0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit()
              else 3 if c in ".,;:'\"()-" else 5 if c == "|" else 4] = 1
    kinds[ord("\n"), 6] = 1
    kinds[ord(" "), 7] = 1
    return kinds


_KINDS = _character_kinds()


def structure(words: Words, bounds: np.ndarray) -> np.ndarray:
    """Structure statistics and size, one row per text; ``bounds`` are its byte offsets."""
    counts = np.stack([np.bincount(words.data[a:b], minlength=256) for a, b in
                       zip(bounds[:-1].tolist(), bounds[1:].tolist())]).astype(np.float32)
    size, n = np.diff(bounds).astype(np.float32), words.counts().astype(np.float32)
    shares = counts @ _KINDS / np.maximum(size, 1)[:, None]

    def again(lag: int) -> np.ndarray:
        same = np.zeros(len(words.hashes) + 1, np.int64)
        if len(words.hashes) > lag:
            np.cumsum(words.hashes[lag:] == words.hashes[:-lag], out=same[lag + 1:])
        low = np.minimum(words.first[:-1] + lag, words.first[1:])
        return (same[words.first[1:]] - same[low]) / np.maximum(n - lag, 1)

    lines = counts[:, ord("\n")] + 1
    return np.column_stack([np.sqrt(shares), again(1), again(2), np.log1p(size), np.log1p(size / np.maximum(n, 1)),
                            np.log1p(n / lines), (n == 0)]).astype(np.float32)


def _featured(column: pa.Array) -> Iterator[tuple[int, int, Words, np.ndarray]]:
    data, offsets = buffers(column)
    for at, to in slices(offsets):
        words = Words(data, offsets[at:to + 1], between_spaces(), lower=False)
        yield at, to, words, structure(words, offsets[at:to + 1] - offsets[at])


@dataclass
class FactorisationMachine:
    """Weights ``w`` and factors ``v`` of word buckets, then of the structure statistics."""

    bias: float
    w: np.ndarray
    v: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def dense(self, stats: np.ndarray) -> np.ndarray:
        return np.clip((stats - self.mean) / self.scale, -4, 4)

    def sums(self, buckets: np.ndarray, first: np.ndarray, stats: np.ndarray) -> tuple:
        """Linear term, summed factors and summed squares per text.  Every word of a text of n
        words counts 1 / sqrt(n); a repeated word is as many features."""
        n = np.diff(first)
        x = 1 / np.sqrt(np.maximum(n, 1)).astype(np.float32)
        own = np.column_stack([self.w, self.v, self.v ** 2])[buckets]
        total = np.zeros((len(n), own.shape[1]), np.float64)
        full = n > 0
        if full.any():
            total[full] = np.add.reduceat(own, first[:-1][full], axis=0)
        k = self.v.shape[1]
        d, base = self.dense(stats), len(self.w) - stats.shape[1]
        linear = total[:, 0] * x + d @ self.w[base:]
        factors = total[:, 1:k + 1] * x[:, None] + d @ self.v[base:]
        squares = total[:, k + 1:] * (x ** 2)[:, None] + d ** 2 @ self.v[base:] ** 2
        return linear, factors, squares, x, d

    def score(self, buckets: np.ndarray, first: np.ndarray, stats: np.ndarray) -> np.ndarray:
        linear, factors, squares, *_ = self.sums(buckets, first, stats)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + (factors ** 2 - squares).sum(1) / 2, -50, 50)))


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def fit(documents: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS, epochs: int = 12,
        rate: float = 0.02, seed: int = 5) -> FactorisationMachine:
    """Fit on labelled texts: ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others
    are ignored).  With more than ``train_rows`` labels, those with the smallest hashes are used.
    Without any label every text scores one half."""
    rows = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "label").limit(train_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words, stats in _featured(batch.column(1)):
                found = _buckets(words).astype(np.int32)
                kept = [found[a:b][np.unique(np.linspace(0, b - a - 1, min(b - a, TRAIN_WORDS)).astype(int))]
                        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array([k.tobytes() for k in kept], pa.binary()),
                     pa.array([s.tobytes() for s in stats], pa.binary())], ["label", "words", "stats"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    table = (texts.join(F.broadcast(rows), "doc_id").select("label", "text")
             .mapInArrow(features, "label int, words binary, stats binary").toArrow())
    size = structure(Words(np.empty(0, np.uint8), np.zeros(2, np.int64), between_spaces(), False),
                     np.zeros(2, np.int64)).shape[1]
    rng = np.random.default_rng(seed)
    width = (1 << BUCKET_BITS) + size
    model = FactorisationMachine(0.0, np.zeros(width, np.float32),
                                 rng.normal(0, 0.02, (width, FACTORS)).astype(np.float32),
                                 np.zeros(size, np.float32), np.ones(size, np.float32))
    if not table.num_rows:
        model.v[:] = 0
        return model
    # an order that does not depend on how the rows arrived
    found = sorted(zip(table["label"].to_pylist(), table["words"].to_pylist(), table["stats"].to_pylist()))
    label = np.array([r[0] for r in found], np.float64)
    words = [np.frombuffer(r[1], np.int32) for r in found]
    stats = np.stack([np.frombuffer(r[2], np.float32) for r in found])
    model.mean, model.scale = stats.mean(0), stats.std(0) + 1e-3
    base = width - size
    moments = [np.zeros((width, 1 + FACTORS), np.float32) for _ in range(2)]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for at in range(0, len(order), 128):
            own = order[at:at + 128]
            step += 1
            n = np.array([len(words[i]) for i in own])
            first = np.concatenate(([0], np.cumsum(n)))
            buckets = np.concatenate([words[i] for i in own]).astype(np.int64)
            linear, factors, squares, x, d = model.sums(buckets, first, stats[own])
            error = 1 / (1 + np.exp(-np.clip(model.bias + linear + (factors ** 2 - squares).sum(1) / 2, -50, 50))) - label[own]
            model.bias -= rate * error.mean()
            used, place = np.unique(buckets, return_inverse=True)
            per_word = np.repeat(np.column_stack([error * x, (error * x)[:, None] * factors, error * x ** 2]), n, axis=0)
            summed = np.column_stack([np.bincount(place, per_word[:, k], len(used)) for k in range(per_word.shape[1])])
            grad = np.column_stack([summed[:, :-1]])
            grad[:, 1:] -= summed[:, -1:] * model.v[used]
            dense = np.column_stack([d.T @ error, d.T @ (error[:, None] * factors)
                                     - (d ** 2).T @ error[:, None] * model.v[base:]])
            rows_, grad = np.concatenate((used, np.arange(base, width))), np.concatenate((grad, dense)) / len(own)
            weights = np.column_stack([model.w[rows_], model.v[rows_]])
            grad += 1e-4 * weights
            moments[0][rows_] = 0.9 * moments[0][rows_] + 0.1 * grad
            moments[1][rows_] = 0.99 * moments[1][rows_] + 0.01 * grad ** 2
            weights -= rate * (moments[0][rows_] / (1 - 0.9 ** step)) / (np.sqrt(moments[1][rows_] / (1 - 0.99 ** step)) + 1e-6)
            model.w[rows_], model.v[rows_] = weights[:, 0], weights[:, 1:]
    return model


def score(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """All columns of ``documents`` and ``quality_score`` (0 to 1; replaces a column so named).

    Every word of every text counts.  A null text is scored as an empty one, from its structure
    alone; repeated rows get equal scores; an empty table stays empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.drop("quality_score")
    rows = rows.select(F.col("text").cast("string").alias("__scored_text"), *rows.columns)
    schema = T.StructType([*rows.schema.fields[1:], T.StructField("quality_score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.score(_buckets(words), words.first, stats)
                     for _, _, words, stats in _featured(batch.column(0))]
            found = np.concatenate(parts) if parts else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found)],
                                             [*batch.schema.names[1:], "quality_score"])

    return rows.mapInArrow(run, schema)
