"""Quality scores learned from preferences between documents.

A Bradley-Terry model: document i is preferred to j with probability
``sigmoid(s_i - s_j)``, where a score ``s`` is linear in features of the text alone.  Every
labelled low-quality document is paired with several good ones, and the logistic loss on
the feature differences is minimised.  A two-parameter logistic curve then turns scores
into the probability of label 1.

The model is fitted on a bounded sample of labelled rows (``max_labelled``); every document
is scored.  Features are computed next to the scan in byte arrays, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.textbytes import Texts, find_words, slices, word_hashes
from gridloss.sources.tables import read_table

# Rows of the labelled sample the model is fitted on, and good documents paired with
# each low-quality one.
MAX_LABELLED = 20_000
PAIRS_PER_ROW = 20

# Byte classes whose shares are features.
_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t\r\x0b\x0c", "\n",
            ".,;:", "!?", "'\"()-", "|<>=_/\\[]{}", "#$%&*+@^~`")


def _class_table() -> np.ndarray:
    table = np.full(256, len(_CLASSES), np.uint8)
    for i, chars in enumerate(_CLASSES):
        table[list(chars.encode())] = i
    return table


_CLASS = _class_table()
_N_BYTE = len(_CLASSES) + 1


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def text_features(texts: Texts) -> np.ndarray:
    """One row of features per text: shares of byte classes, repeated words and lengths."""
    offsets, data = texts.offsets, texts.data
    size = np.maximum(np.diff(offsets), 1)
    kinds = _CLASS[data]
    shares = [_per_text(kinds == k, offsets) / size for k in range(_N_BYTE)]
    doubled = np.zeros(len(data), bool)
    doubled[1:] = (data[1:] == data[:-1]) & (kinds[1:] >= 5) & (kinds[1:] < len(_CLASSES))
    words = find_words(texts)
    counts = np.diff(words.first)
    hashes = word_hashes(data, words)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    n_words = np.maximum(counts, 1)
    share = np.column_stack([*shares, _per_text(doubled, offsets) / size, _per_text(again, words.first) / n_words])
    lengths = np.column_stack([np.log1p(counts), np.log1p(size / n_words), counts == 0])
    return np.column_stack([share, np.sqrt(share), lengths])


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised features, and the curve from scores to probabilities.

    As many labelled rows have a probability under ``cut`` as have label 0.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float
    cut: float

    def preference(self, features: np.ndarray) -> np.ndarray:
        """The Bradley-Terry score; 0 for all where there was nothing to learn."""
        if not self.weights.any():
            return np.zeros(len(features))
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.preference(features) + self.intercept)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _newton(x: np.ndarray, y: np.ndarray, ridge: float, rounds: int = 25) -> np.ndarray:
    """Minimise mean logistic loss plus ``ridge`` times half the squared weights."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _sigmoid(x @ w)
        gradient = x.T @ (p - y) / len(y) + ridge * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_preferences(features: np.ndarray, good: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit the model on labelled rows; with one label only, every score is that label's share."""
    width = features.shape[1] if features.ndim == 2 and len(features) else 1
    if not len(features) or good.all() or not good.any():
        share = float(good.mean()) if len(features) else 0.5
        level = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, level, 0.0)
    mean, scale = features.mean(0), features.std(0) + 1e-6
    x = np.clip((features - mean) / scale, -8, 8)
    rng = np.random.default_rng(seed)
    low = np.repeat(np.flatnonzero(~good), PAIRS_PER_ROW)
    differences = x[rng.choice(np.flatnonzero(good), len(low))] - x[low]
    signs = np.where(rng.random(len(low)) < 0.5, 1.0, -1.0)
    weights = _newton(differences * signs[:, None], (signs > 0).astype(float), 1e-3)
    scores = x @ weights
    slope, intercept = _newton(np.column_stack([scores, np.ones(len(scores))]), good.astype(float), 1e-4)
    cut = np.sort(_sigmoid(slope * scores + intercept))[np.count_nonzero(~good)]
    return QualityModel(mean, scale, weights, float(slope), float(intercept), float(cut))


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            values = text_features(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(texts.row, len(values)), pa.array(list(values), pa.list_(pa.float64()))],
                ["label", "features"],
            )


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) over the texts of ``docs``.

    At most ``max_labelled`` rows, in the order of a hash of their id, take part; rows
    without an id or a label are left out.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_labelled)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("label", "text")
        .mapInArrow(_feature_batches, "label int, features array<double>")
        .toPandas()
    )
    features = np.array(rows["features"].tolist(), float)
    # Rows arrive in any order; sorting them keeps the fit the same from run to run.
    order = np.lexsort([*features.T, rows["label"].to_numpy()]) if len(rows) else []
    return fit_preferences(features[order], rows["label"].to_numpy()[order] == 1)


def score_quality(docs: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``name``: the probability of label 1.

    Only ``text`` is read for it.  NULL and empty texts get the score of an empty text.  A
    column of that name in ``docs`` is replaced; all other columns and rows stay.
    """
    others = [c for c in docs.columns if c != name]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.probability(text_features(t)) for t in slices(batch.column("text"))]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*others, name])

    schema = docs.select(*others).schema.add(name, "double")
    return docs.select(*others).mapInArrow(scored, schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold kept from learning: crc32 of the id as text, modulo ``folds``, is 0."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four folds of five."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
