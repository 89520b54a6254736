"""A convolutional text classifier for toxicity, trained on all labelled texts in parallel.

Words and their first letters are hashed into embedding tables, so unseen endings of
a known stem still count. Filters of several widths slide over the words; the
highest response of each filter in the whole text feeds a logistic output.

Training goes in rounds. In each, every task starts from the same weights and learns
from its own part of the texts; what the tasks changed is averaged for the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.near_duplicates import _likely
from tripmart.llm.storage import partitions, whole_row, written
from tripmart.llm.textarrays import LOWER, byte_set, flat_bytes, mix, running_hash, slices, word_bounds

BUCKETS = 1 << 14
PREFIXES = (4, 5)  # bytes
ROUNDS = 3
TEXTS_PER_TASK = 4096  # a task learns from about so many texts at least, and holds no more of them at once
HELD_WORDS = 1 << 22  # nor more words than these, unless one slice of texts has more
_PART = 1 << 10  # rows of the embedding that are averaged together
_SLICE = 1 << 18
# Words are letters, digits and all beyond ASCII.
_SEPARATOR = byte_set(b for b in range(128) if not chr(b).isalnum())


def token_ids(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of texts: (low, high, ids, first); one row of ids per word, for the word and its prefixes."""
    data, offsets = flat_bytes(texts)
    for low, high in slices(offsets, _SLICE):
        own, bounds = LOWER[data[offsets[low]:offsets[high]]], offsets[low:high + 1] - offsets[low]
        starts, ends, first = word_bounds(own, bounds, _SEPARATOR)
        sums, powers = running_hash(own)
        ids = np.empty((len(starts), 1 + len(PREFIXES)), np.int32)
        for k, stop in enumerate((ends, *(np.minimum(ends, starts + n) for n in PREFIXES))):
            ids[:, k] = mix((sums[stop] - sums[starts]) * powers[starts] + np.uint64(k)) % np.uint64(BUCKETS) + k * BUCKETS
        yield low, high, ids, first


@dataclass
class ConvolutionalClassifier:
    """Hashed embeddings, filters of ``widths`` words with max pooling, and a logistic output."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    size: int = 8
    seed: int = 11
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.weights = {"embedding": rng.normal(0, 0.1, ((1 + len(PREFIXES)) * BUCKETS, self.size)).astype(np.float32),
                        "out": rng.normal(0, 0.1, len(self.widths) * self.filters).astype(np.float32),
                        "bias": np.zeros(1, np.float32)}
        for w in self.widths:
            self.weights[f"filter{w}"] = rng.normal(0, 0.5, (w * self.size, self.filters)).astype(np.float32)
        # Squared slopes of the embedding so far: the more of them, the smaller are further steps.
        self.squares = np.full(self.weights["embedding"].shape, 1e-8, np.float32)

    def tables(self) -> list[np.ndarray]:
        """Copies of all that is learned, as tables: parts of the embedding with its squares, then the rest as one row."""
        embedding = np.hstack([self.weights["embedding"], self.squares])
        rest = np.concatenate([v.ravel() for k, v in self.weights.items() if k != "embedding"])
        return [*np.split(embedding, len(embedding) // _PART), rest[None]]

    def add(self, changes: dict[int, np.ndarray]) -> None:
        """Adds to each of :meth:`tables` what ``changes`` has under its number."""
        *parts, rest = (table + changes.get(k, np.float32(0)) for k, table in enumerate(self.tables()))
        self.weights["embedding"], self.squares = (np.ascontiguousarray(v) for v in np.hsplit(np.vstack(parts), 2))
        at = 0
        for name, value in self.weights.items():
            if name != "embedding":
                self.weights[name] = rest[0, at:at + value.size].reshape(value.shape).copy()
                at += value.size

    def _pooled(self, ids: np.ndarray, first: np.ndarray, with_places: bool = False):
        """Highest response of every filter per text (0 if none is above), and where it is."""
        words = self.weights["embedding"][ids].sum(axis=1)
        texts, n = len(first) - 1, len(words)
        pooled = np.zeros((texts, len(self.widths) * self.filters), np.float32)
        places = np.full(pooled.shape, -1, np.int64)
        for k, width in enumerate(self.widths):
            ends = first[1:] - width + 1
            some = np.flatnonzero(ends > first[:-1])
            if not len(some):
                continue
            kernel = self.weights[f"filter{width}"].reshape(width, self.size, self.filters)
            response = sum(words[j:n - width + 1 + j] @ kernel[j] for j in range(width))
            bounds = np.stack([first[some], ends[some]], 1).ravel()
            columns = slice(k * self.filters, (k + 1) * self.filters)
            padded = np.vstack([response, np.zeros((width, self.filters), np.float32)])
            best = np.maximum.reduceat(padded, bounds, axis=0)[::2]
            pooled[some, columns] = np.maximum(best, 0)
            if with_places:
                for text, low, high in zip(some, first[some], ends[some], strict=True):
                    at = response[low:high].argmax(axis=0)
                    places[text, columns] = np.where(pooled[text, columns] > 0, low + at, -1)
        return words, pooled, places

    def scores(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        pooled = self._pooled(ids, first)[1]
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights["out"] + self.weights["bias"], -30, 30)))

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.01):
        """Adam on the log loss, weighed by text; only the words that won a filter's maximum get gradients.

        Each step sees a random half of the words, so no text can be learned by its rare words.
        """
        rng = np.random.default_rng(self.seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items() if k != "embedding"}
        squares = self.squares
        step = 0
        batches = max(1, len(texts) // batch)
        for _ in range(epochs if len(texts) else 0):
            order = rng.permutation(len(texts))
            for chosen in np.array_split(order, batches):
                step += 1
                drawn = [texts[i][rng.random(len(texts[i])) < 0.5] for i in chosen]
                ids, first = np.concatenate(drawn), np.cumsum([0, *map(len, drawn)])
                words, pooled, places = self._pooled(ids, first, with_places=True)
                guess = 1 / (1 + np.exp(-np.clip(pooled @ self.weights["out"] + self.weights["bias"], -30, 30)))
                error = ((guess - labels[chosen]) * weights[chosen] / len(chosen)).astype(np.float32)
                slopes = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
                back = error[:, None] * self.weights["out"]
                touched, pull = [], []
                for k, width in enumerate(self.widths):
                    kernel = self.weights[f"filter{width}"]
                    text, unit = np.nonzero(places[:, k * self.filters:(k + 1) * self.filters] >= 0)
                    at, value = places[text, k * self.filters + unit], back[text, k * self.filters + unit]
                    window = words[at[:, None] + np.arange(width)].reshape(len(at), width * self.size)
                    slope = np.zeros_like(kernel).T
                    np.add.at(slope, unit, value[:, None] * window)
                    slopes[f"filter{width}"] = slope.T
                    touched.append((at[:, None] + np.arange(width)).ravel())
                    pull.append((value[:, None] * kernel.T[unit]).reshape(-1, self.size))
                touched, pull = ids[np.concatenate(touched)], np.concatenate(pull)
                rows, where = np.unique(touched, return_inverse=True)
                slope = np.zeros((len(rows), self.size), np.float32)
                for k in range(touched.shape[1]):
                    np.add.at(slope, where.reshape(touched.shape)[:, k], pull)
                squares[rows] += slope**2
                self.weights["embedding"][rows] -= 5 * rate * slope / np.sqrt(squares[rows])
                for name, value in slopes.items():
                    mean, square = moments[name]
                    mean += 0.1 * (value - mean)
                    square += 0.01 * (value**2 - square)
                    self.weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return self


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learned from: crc32 of the id as text, modulo 5, is 0."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(id, lang, text, label) of every labelled document outside of the held-out fifth, stored in parts of mixed documents."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = written(known.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max(label).cast("int").alias("label")), "labels")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("lang").cast("string"), F.col("text").cast("string"))
    n = partitions(docs.sparkSession)
    return written(_likely(texts, known).repartition(n, "id").join(known.repartition(n, "id"), "id"), "labelled-texts")


def _held_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Words and labels of as many texts as a task may hold at once."""
    texts: list[np.ndarray] = []
    marks: list[int] = []
    words = 0
    for batch in batches:
        for low, high, ids, first in token_ids(batch.column("text")):
            if texts and (len(texts) + high - low > TEXTS_PER_TASK or words + len(ids) > HELD_WORDS):
                yield texts, np.array(marks, np.float32)
                texts, marks, words = [], [], 0
            texts += [ids[a:b] for a, b in zip(first, first[1:], strict=False)]
            marks += batch.column("label").slice(low, high - low).to_pylist()
            words += len(ids)
    if texts:
        yield texts, np.array(marks, np.float32)


def _learn_round(model: ConvolutionalClassifier, texts: DataFrame, tasks: int, balance: np.ndarray, epochs: int) -> None:
    """Every task learns from its part of ``texts`` (text, label); ``model`` then takes the average change.

    A word's embedding is averaged over the tasks that changed it. ``balance`` weighs the labels 0 and 1.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = ["part", "tasks", "change"]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = deepcopy(shared.value)
        for words, marks in _held_texts(batches):
            own.fit(words, marks, balance[marks.astype(int)], epochs)
        for k, (new, old) in enumerate(zip(own.tables(), shared.value.tables(), strict=True)):
            change = new - old
            changed = change.any(axis=1).astype(np.float32)
            if changed.any():
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([changed.tobytes()]), pa.array([change.tobytes()])], names)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for k, *values in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
                new = [np.frombuffer(v, np.float32) for v in values]
                sums[k] = [a + b for a, b in zip(sums[k], new, strict=True)] if k in sums else new
        for k, (tasks_with_change, change) in sums.items():
            mean = change.reshape(len(tasks_with_change), -1) / np.maximum(tasks_with_change, 1)[:, None]
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([mean.tobytes()])], ["part", "change"])

    changes = texts.select("text", "label").coalesce(tasks).mapInArrow(learn, "part long, tasks binary, change binary")
    means = changes.repartition("part").mapInArrow(total, "part long, change binary").collect()  # as large as the model
    shapes = [table.shape for table in model.tables()]
    model.add({r.part: np.frombuffer(r.change, np.float32).reshape(shapes[r.part]) for r in means})
    shared.destroy()


def _score_counts(model: ConvolutionalClassifier, texts: DataFrame) -> list[Row]:
    """How many of ``texts`` have each score (in thousandths) and label, by language where that has ten toxic ones."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, ids, first in token_ids(batch.column("text")):
                marks = np.minimum(shared.value.scores(ids, first) * 1000, 999).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(marks), *(batch.column(c).slice(low, high - low) for c in ("lang", "label"))],
                                                 ["mark", "lang", "label"])

    counts = texts.select("lang", "label", "text").mapInArrow(score, "mark int, lang string, label int").groupBy("lang", "label", "mark").count()
    toxic = F.sum(F.col("label") * F.col("count")).over(Window.partitionBy("lang"))
    counts = counts.withColumn("lang", F.when((toxic >= 10) & (F.col("lang") != ""), F.col("lang")))
    return counts.groupBy("lang", "label", "mark").agg(F.sum("count").alias("n")).collect()


def train(docs: DataFrame, labels: DataFrame) -> tuple[ConvolutionalClassifier, dict[str | None, float]]:
    """The classifier and a threshold for each language, from all labelled documents that are not held out.

    Learned from texts and labels.toxic alone. The weights come from four fifths of the
    documents. A language's threshold is the one with the highest F1 on the last fifth;
    languages with few labels have 0.5, and without any toxic label none is reached.
    """
    model, known = ConvolutionalClassifier(), labelled_texts(docs, labels, "toxic")
    judging = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    learning = known.where(~judging)
    sizes = {r.label: r["count"] for r in learning.groupBy("label").count().collect()}  # two classes
    n = sum(sizes.values())
    if n:
        balance = np.array([n / 2 / max(1, sizes.get(k, 0)) for k in (0, 1)], np.float32)
        epochs = max(3, 200 * 64 // n)  # few texts are gone through more often
        for _ in range(ROUNDS):
            _learn_round(model, learning, max(1, n // TEXTS_PER_TASK), balance, epochs)
    rows = _score_counts(model, known.where(judging))
    score, label, weight = (np.array(v, float) for v in ([(r.mark + 0.5) / 1000 for r in rows], [r.label for r in rows], [r.n for r in rows]))
    if (weight * label).sum() >= 10:  # one half shall be the best threshold over all languages
        best = _best_threshold(score, label, weight)
        model.weights["bias"] -= np.log(best / (1 - best))
        score = 1 / (1 + (1 / score - 1) * best / (1 - best))
    thresholds = {} if sizes.get(1) or label.any() else {None: 2.0}  # nothing is rejected without an example
    for lang in {r.lang for r in rows if r.lang}:
        own = np.array([r.lang == lang for r in rows], bool)
        thresholds[lang] = _best_threshold(score[own], label[own], weight[own])
    return model, thresholds


def _best_threshold(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the thresholds with the highest F1."""
    grid = np.linspace(0.02, 0.98, 97)
    hits = np.array([[(weight * label * (score >= t)).sum(), (weight * (score >= t)).sum()] for t in grid])
    f1 = 2 * hits[:, 0] / np.maximum(hits[:, 1] + (weight * label).sum(), 1e-9)
    return float(np.median(grid[np.isclose(f1, f1.max())]))


def toxicity(docs: DataFrame, labels: DataFrame, with_row: bool = False) -> DataFrame:
    """How likely each document is toxic, and whether its language's threshold rejects it.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic; other columns are
    ignored. Returns one row per document row: doc_id, score (0 to 1, from the whole
    text alone) and rejected. Null or empty text gets the score of no words. Without
    labels all scores are near one half and nothing is rejected. Repeated labels count
    as toxic if one of them says so. With ``with_row`` the whole input row follows as
    the struct ``row``.
    """
    model, thresholds = train(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = ["doc_id", "lang", *["row"] * with_row]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, ids, first in token_ids(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shared.value.scores(ids, first).astype(np.float64)),
                     *(batch.column(c).slice(low, high - low) for c in kept)], ["score", *kept])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"),
                        *[whole_row(docs)] * with_row)
    scored = texts.mapInArrow(score, StructType([*StructType.fromDDL("score double"), *[texts.schema[c] for c in kept]]))
    least = F.lit(thresholds.get(None, 0.5))
    for lang, threshold in thresholds.items():
        if lang:
            least = F.when(F.col("lang") == lang, threshold).otherwise(least)
    return scored.select("doc_id", "score", (F.col("score") >= least).alias("rejected"), *kept[2:])
