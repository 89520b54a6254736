"""Document quality by a regularised quadratic discriminant.

Statistics of whole texts are transformed to be closer to normal. Each class has a
mean and a covariance, shrunk towards its diagonal; the score comes from the
difference of the two log densities, whose Mahalanobis terms use Cholesky factors
computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written
from tripmart.llm.textarrays import WHITE_SPACE, byte_set, flat_bytes, mix, running_hash, slices, word_bounds
from tripmart.llm.toxicity import held_out

_SLICE = 1 << 18
# Shares of bytes: capitals, digits, symbols, exclamation marks, ordinary punctuation and line ends.
_KINDS = [byte_set(range(65, 91)), byte_set(range(48, 58)), byte_set(b"#*$%&|<>=+@^~_{}[]\\"), byte_set(b"!"),
          byte_set(b".,;:?'\"()-"), byte_set(b"\n")]
_KIND_OF = np.full(256, len(_KINDS), np.int64)
for _i, _table in enumerate(_KINDS):
    _KIND_OF[_table] = _i
FEATURES = len(_KINDS) + 5


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text."""
    data, offsets = flat_bytes(texts)
    out = np.zeros((len(offsets) - 1, FEATURES))
    for low, high in slices(offsets, _SLICE):
        own, bounds = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        size, texts_here = np.diff(bounds), high - low
        text_of_byte = np.repeat(np.arange(texts_here), size)
        kinds = np.bincount(text_of_byte * (len(_KINDS) + 1) + _KIND_OF[own], minlength=texts_here * (len(_KINDS) + 1))
        kinds = kinds.reshape(texts_here, -1)[:, :-1]
        starts, ends, first = word_bounds(own, bounds, WHITE_SPACE)
        n = np.diff(first)
        text_of_word = np.repeat(np.arange(texts_here), n)
        sums, powers = running_hash(own)
        words = mix((sums[ends] - sums[starts]) * powers[starts])
        same = (words[1:] == words[:-1]) & (text_of_word[1:] == text_of_word[:-1])
        doubled = np.bincount(text_of_word[1:][same], minlength=texts_here)
        pairs = words[1:] * np.uint64(3) + words[:-1]
        order = np.lexsort((pairs, text_of_word[1:])) if len(pairs) else np.empty(0, np.int64)
        held, owner = pairs[order], text_of_word[1:][order]
        again = np.bincount(owner[1:][(held[1:] == held[:-1]) & (owner[1:] == owner[:-1])], minlength=texts_here)
        letters = np.bincount(text_of_word, weights=ends - starts, minlength=texts_here)
        some = np.maximum(n, 1)
        rows = out[low:high]
        rows[:, :len(_KINDS)] = np.log((kinds + 0.2) / (size + 20)[:, None])
        rows[:, -5] = np.log(n + 1)
        rows[:, -4] = np.log((letters + 5) / (some + 1))
        rows[:, -3] = np.log((doubled + 0.2) / (some + 10))
        rows[:, -2] = np.log((again + 0.5) / (some + 10))
        rows[:, -1] = np.log((kinds[:, 2] + kinds[:, 3] + 0.5) / (some + 5))
    return out


class QuadraticDiscriminant:
    """Two normal densities from summed moments, with covariances shrunk by ``shrinkage``."""

    def __init__(self, moments: dict[int, np.ndarray], shrinkage: float = 0.1):
        self.parts = []
        for label in (0, 1):
            total = moments.get(label, np.zeros((FEATURES + 1, FEATURES + 1)))
            n = total[0, 0]
            mean = total[0, 1:] / max(n, 1)
            cov = total[1:, 1:] / max(n, 1) - np.outer(mean, mean)
            weight = min(1.0, shrinkage + FEATURES / max(n, 1))
            cov = (1 - weight) * cov + weight * np.diag(np.diag(cov)) + 0.01 * np.eye(FEATURES)
            factor = np.linalg.cholesky(cov)
            self.parts.append((mean, np.linalg.inv(factor), -np.log(np.diag(factor)).sum()))
        self.known = all(label in moments for label in (0, 1))
        self.slope, self.shift = 1.0, 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, damped far out, where neither density means much."""
        if not self.known:
            return np.zeros(len(x))
        zero, one = (size - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, size in self.parts)
        return np.arcsinh(one - zero)

    def calibrate(self, value: np.ndarray, label: np.ndarray, count: np.ndarray) -> None:
        """Fit a logistic curve to binned differences by Newton steps."""
        design, weights = np.stack([value, np.ones_like(value)], 1), np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
            slope = design.T @ (count * (label - p)) - 0.01 * weights
            curve = (design * (count * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
            weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
        self.slope, self.shift = weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(x) + self.shift, -30, 30)))


def _rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, FEATURES)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each document is of good quality.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1); other columns
    are ignored. Returns one row per document row: doc_id and score (0 to 1). Learns
    from every labelled document outside the held-out fifth, by its text alone. Null
    text is empty and scored like any other. If a class has no labels every score is
    one half. Repeated labels count as good only if all of them say so.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in statistics(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["doc_id", "statistics"])

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            x = np.insert(_rows(batch.column("statistics")), 0, 1.0, axis=1)
            label = batch.column("quality").to_numpy()
            for value in np.unique(label):
                own = x[label == value]
                total[int(value)] = total.get(int(value), 0) + own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()),
                                          pa.array([m.tobytes() for m in total.values()], pa.binary())], ["quality", "moments"])

    measured = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, statistics binary"), "text-statistics")
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))
    learned = measured.join(known, "doc_id").select("statistics", "quality")
    total: dict[int, np.ndarray] = {}
    for row in learned.mapInArrow(moments, "quality int, moments binary").toLocalIterator():  # two small rows per task
        own = np.frombuffer(row.moments).reshape(FEATURES + 1, FEATURES + 1)
        total[row.quality] = total.get(row.quality, 0) + own
    model = QuadraticDiscriminant(total)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.round(model.difference(_rows(batch.column("statistics"))), 1)
            yield pa.RecordBatch.from_arrays([pa.array(value), batch.column("quality")], ["value", "quality"])

    if model.known:
        counts = learned.mapInArrow(bins, "value double, quality int").groupBy("value", "quality").count().collect()
        model.calibrate(*(np.array([r[i] for r in counts], float) for i in range(3)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(_rows(batch.column(1))))],
                                             ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
