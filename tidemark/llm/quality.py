"""Scores text quality with a classifier learned from good examples only.

Trusted good documents are the positives; ordinary web text, a mix of good and
bad, is unlabelled.  With an estimate of the share of good text in that mix,
the risk of calling bad text good can be written without a single negative
example: what the unlabelled text costs, less what its good part would cost.
That difference cannot truly be negative, so training clips it at zero
(the non-negative estimator), which keeps a flexible model from overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import map_texts

# Training uses at most so many documents of either kind.
POSITIVES = 4_000
UNLABELLED = 8_000
FEATURES = 1_024
STEPS = 400
THRESHOLD = 0.3
FOLDS = 5


def _byte_classes() -> np.ndarray:
    """Letters count by case and digits as one; other ASCII bytes stand for
    themselves.  Bytes beyond ASCII are letters of other alphabets."""
    classes = np.arange(256, dtype=np.uint32)
    classes[ord("a"):ord("z") + 1] = classes[128:] = ord("a")
    classes[ord("A"):ord("Z") + 1] = ord("A")
    classes[ord("0"):ord("9") + 1] = ord("0")
    return classes


CLASSES = _byte_classes()


class Model(NamedTuple):
    """A linear model over text features, and the estimated share of good text."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; higher means better text."""
        return _sigmoid(features @ self.weights + self.bias)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


def text_features(text: str | None) -> np.ndarray:
    """Root frequencies of triples of byte classes over the whole text, which
    show its layout in any language; texts of fewer than three bytes, and
    null, have none."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(raw) < 3:
        return np.zeros(FEATURES, np.float32)
    codes = CLASSES[raw]
    triples = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    found = np.bincount((triples * np.uint32(0x9E3779B1)) >> np.uint32(22), minlength=FEATURES)
    return np.sqrt(found / len(triples)).astype(np.float32)


def _train(rows: np.ndarray, good: int, prior: float, seed: int) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk with the sigmoid loss, by Adam.  The
    first ``good`` rows are the good texts, the others the unlabelled ones."""
    rng = np.random.default_rng(seed)
    weights = np.append(rng.normal(0, 0.01, rows.shape[1]), 0.0)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = _sigmoid(rows @ weights[:-1] + weights[-1])
        slope = score * (1 - score)
        of_good, of_mixed = slope[:good] / good, slope[good:] / (len(rows) - good)
        bad_risk = score[good:].mean() - prior * score[:good].mean()
        # Below zero the bad part is overfitted: step back from it alone.
        if bad_risk >= 0:
            pull = np.concatenate([-2 * prior * of_good, of_mixed])
        else:
            pull = np.concatenate([prior * of_good, -of_mixed])
        gradient = np.append(pull @ rows, pull.sum()) + 1e-4 * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        weights -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def estimate_prior(good: np.ndarray, mixed: np.ndarray, seed: int = 1) -> float:
    """The share of good text among the unlabelled.

    A model that tells good from unlabelled is trained on one half.  On the
    other, any range of high scores holds at least ``share`` times as much of
    the unlabelled text as of the good, with equality where no bad text
    scores as high; so the smallest ratio over ranges that hold a fair part of
    the good text estimates the share.
    """
    weights, _ = _train(np.vstack([good[::2], mixed[::2]]), len(good[::2]), 0.5, seed)
    high_good, high_mixed = np.sort(good[1::2] @ weights), np.sort(mixed[1::2] @ weights)
    if not len(high_good) or not len(high_mixed):
        return 0.5
    cuts = np.quantile(high_good, np.linspace(0.02, 0.7, 35))
    of_good = 1 - np.searchsorted(high_good, cuts) / len(high_good)
    of_mixed = 1 - np.searchsorted(high_mixed, cuts) / len(high_mixed)
    return float(np.clip((of_mixed / of_good).min(), 0.05, 0.95))


def fit(good: np.ndarray, mixed: np.ndarray, seed: int = 1) -> Model:
    """Features are scaled by their spread in the unlabelled text.  The scaled
    ones are held once, as they take most of the memory."""
    if not len(good) or not len(mixed):
        return Model(np.zeros(FEATURES), 0.0, 0.5)
    center, spread = mixed.mean(0, np.float64), mixed.std(0, np.float64) + 1e-3
    first = len(good)
    rows = np.empty((first + len(mixed), good.shape[1]))
    np.subtract(good, center, out=rows[:first])
    np.subtract(mixed, center, out=rows[first:])
    del good, mixed
    rows /= spread
    prior = estimate_prior(rows[:first], rows[first:], seed)
    weights, bias = _train(rows, first, prior, seed)
    return Model(weights / spread, bias - float(center @ (weights / spread)), prior)


def held_out():
    """A fifth of the documents, by checksum of the id, is kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def _first_by_hash(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the ids, the first by hash.  Hashes are spread
    evenly, so those that can be among the first lie below a bound that
    follows from the number of ids, and only they are sorted."""
    place = F.xxhash64("doc_id")
    share = (2 * most + 100) / max(ids.count(), 1)
    if share < 1:
        ids = ids.filter(place < int(share * 2 ** 64) - 2 ** 63)
    return ids.orderBy(place, "doc_id").limit(most)


def _sampled_features(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Features of at most ``most`` documents out of ``ids``.  Only ids are
    joined and sorted; the texts stay where they are read, as the chosen ids,
    no more than ``most``, are sent to them."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([text_features(text.as_py()).tobytes() for text in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "features"])

    chosen = docs.join(F.broadcast(_first_by_hash(ids, most)), "doc_id", "left_semi").select("doc_id", "text")
    # A repeated id brings all its rows, so the limit holds for rows as well.
    rows = map_texts(chosen, features, "doc_id bigint, features binary").orderBy("doc_id", "features").limit(most).toArrow()
    return np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, FEATURES)


def fit_on(docs: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> Model:
    """Learn from documents marked good in ``labels`` (doc_id, quality) and
    from unlabelled ones; held-out documents take no part."""
    known = docs.select(F.col("doc_id").cast("bigint"), "text").filter(~held_out())
    ids = known.select("doc_id")
    trusted = labels.filter("quality = 1").select(F.col("doc_id").cast("bigint")).distinct()
    return fit(_sampled_features(known, ids.join(trusted, "doc_id", "left_semi"), positives), _sampled_features(known, ids, unlabelled))


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every whole text; null and empty texts have the
    score that the model gives to a text without features."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(model.scores(text_features(text.as_py()))) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), scored, "doc_id bigint, score double")


def good_documents(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose whole text scores at least ``threshold``, with all
    their columns."""
    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([bool(model.scores(text_features(text.as_py())) >= threshold) for text in batch["text"]], pa.bool_()))

    return map_texts(docs, passed, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and decision for every document, and whether it was held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_on(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
