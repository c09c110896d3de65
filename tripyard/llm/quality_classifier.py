"""Text quality by naive Bayes support vectors.

Indicators of n-grams are scaled by the log-ratio of how often the two classes
have them; a linear hinge-loss model is then fitted on the scaled indicators by
dual coordinate descent.
"""

import operator

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, functions as F

from tripyard.llm.labelled import held_out, training_texts
from tripyard.llm.tables import map_texts, read_documents, texts

BUCKETS = 1 << 18
_BLOCK = 1 << 20


class NgramIndicators:
    """The set of hashed n-grams of a text: runs of one to four bytes, and runs of one repeated word."""

    def __init__(self):
        self.seen = np.zeros(BUCKETS, bool)

    def __call__(self, text: str) -> np.ndarray:
        data, seen = text.encode("utf-8", "surrogatepass"), self.seen
        for at in range(0, len(data), _BLOCK):
            bytes_ = np.frombuffer(data[at:at + _BLOCK + 3], np.uint8).astype(np.uint32)
            run = bytes_ + np.uint32(1)
            for size in range(1, 5):
                if size > 1:
                    run = run[:-1] * np.uint32(257) + bytes_[size - 1:] + np.uint32(1)
                seen[(run * np.uint32(2654435769)) >> np.uint32(14)] = True
        words = text.split()
        run = 1
        for same in map(operator.eq, words, words[1:]):
            run = run + 1 if same else 1
            if run > 1:
                seen[min(run, 8)] = True
        found = np.flatnonzero(seen).astype(np.int32)
        seen[found] = False
        return found


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, y: np.ndarray, cost: float = 1.0,
              epochs: int = 20, seed: int = 0) -> np.ndarray:
    """Linear hinge-loss weights by dual coordinate descent; rows hold the places of their indicators.

    Each row is scaled to unit length. One dual variable at a time takes its best
    value within [0, cost], and the weights follow.
    """
    weights, alpha, order = np.zeros(len(scale)), np.zeros(len(rows)), np.random.default_rng(seed)
    values = [scale[r] / max(np.sqrt(np.square(scale[r]).sum()), 1e-12) for r in rows]
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = y[i] * (weights[rows[i]] @ values[i]) - 1
            to = min(max(alpha[i] - gradient, 0.0), cost)
            if to != alpha[i]:
                weights[rows[i]] += (to - alpha[i]) * y[i] * values[i]
                moved = max(moved, abs(to - alpha[i]))
                alpha[i] = to
        if moved < 1e-3:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, prior: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities; ``prior`` weights the rows."""
    slope, offset = 1.0, 0.0
    target = np.where(labels > 0, 0.995, 0.005)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        g, h = prior * (p - target), prior * p * (1 - p) + 1e-9
        hessian = np.array([[h @ margins**2 + 1e-3, h @ margins], [h @ margins, h.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [g @ margins + 1e-3 * slope, g.sum()])
        slope, offset = slope - np.clip(step[0], -2, 2), offset - np.clip(step[1], -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(slope), float(offset)


@dataclass
class QualityModel:
    """Weights per n-gram bucket and the sigmoid over the margin; about 2 MB."""

    weights: np.ndarray
    scale: np.ndarray
    slope: float
    offset: float

    def scorer(self) -> Callable[[str], float]:
        indicators, squares = NgramIndicators(), np.square(self.scale)
        product = self.weights * self.scale

        def score(text: str) -> float:
            found = indicators(text)
            margin = product[found].sum() / max(np.sqrt(squares[found].sum()), 1e-12)
            return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))
        return score


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 2500) -> QualityModel:
    """Learn from a bounded sample: ``rows_per_class`` labelled documents of each class at most.

    The executors turn texts into indicators; only these reach the driver. With
    rows of one class alone, or none, every text gets the share of that class.
    """
    def make():
        indicators = NgramIndicators()
        return lambda text: (indicators(text).tobytes(),)

    chosen = training_texts(docs, labels, "quality", rows_per_class)
    known = chosen.select("doc_id", "label").distinct()
    found = map_texts(chosen.select("doc_id", "text"), make, "grams binary")
    sample = found.join(F.broadcast(known), "doc_id").select("label", "grams").toArrow()
    y = np.array(sample["label"].to_pylist(), int)
    rows = [np.frombuffer(g.as_py(), np.int32) for g in sample["grams"]]
    if len(set(y)) < 2:
        return QualityModel(np.zeros(BUCKETS), np.ones(BUCKETS), 1.0, 0.0 if not len(y) else 5.0 if y[0] else -5.0)
    counts = np.ones((2, BUCKETS))
    for r, label in zip(rows, y):
        counts[label, r] += 1
    scale = np.log(counts[1] / (np.sum(y == 1) + 2)) - np.log(counts[0] / (np.sum(y == 0) + 2))
    sign = np.where(y == 1, 1, -1)
    fitted = np.arange(len(y)) % 5 != 0
    weights = fit_hinge([r for r, f in zip(rows, fitted) if f], scale, sign[fitted])
    rest = [r for r, f in zip(rows, fitted) if not f]
    margins = np.array([weights[r] @ scale[r] / max(np.sqrt(np.square(scale[r]).sum()), 1e-12) for r in rest])
    slope, offset = fit_sigmoid(margins, y[~fitted], np.ones(len(rest)))
    return QualityModel(weights.astype(np.float32), scale.astype(np.float32), slope, offset)


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, rows_per_class: int = 2500,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Only texts enter a score; a null text scores like an empty one. Rows that
    ``held_out`` marks are never learned from.
    """
    docs = texts(documents, id_col, text_col)
    model = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels, rows_per_class))

    def make():
        score = model.value.scorer()
        return lambda text: (score(text),)

    return map_texts(docs, make, "score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good_texts(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose text scores ``threshold`` or more, with all their columns.

    A null text scores like an empty one; of rows that repeat an ID each is judged by its own text.
    """
    model = documents.sparkSession.sparkContext.broadcast(train_quality(texts(documents), labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.value.scorer()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield part.filter(pa.array([score(t.as_py() or "") >= threshold for t in part.column("text")], pa.bool_()))
        pa.default_memory_pool().release_unused()

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a folder, learned from its labels."""
    return quality_scores(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
