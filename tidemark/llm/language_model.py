"""Scores texts with a log-bilinear neural language model.

The model predicts the class of the next word from the two words before it: the
vectors of their classes, each multiplied by a matrix of its place, add up to a
prediction that is compared with the vector of every class.  Frequent words have
a class of their own, others share one by their ending.  Within a class, words
are as likely as they are frequent.

Training is noise-contrastive: the model learns to tell the word that followed
from words drawn by frequency alone, which needs no normalisation.  Spark counts
which class follows which two over all training texts; these counts are all that
training needs, and their number is bounded by the classes.  Scores are
normalised: one batched matrix product gives every class's probability after
every pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize

# Classes: the start of a text, its end, all other words, then frequent words
# and frequent endings.
START, END, OTHER, FIRST_WORD = 0, 1, 2, 3
OWN_CLASS = 60
ENDINGS = 120
# Words whose counts every worker holds; all others meet their counts in a join.
WORDS_HELD = 100_000
# Distinct words that a task counts before it sends them on.
WORDS_COUNTED = 200_000
SMOOTHING = 0.1
FOLDS = 10

VECTOR = 32
NOISE = 10
STEPS = 400
BATCH = 2_048
RATE = 0.02
# Pull of all vectors towards zero, as if so many tokens spoke for it.
PULL = 10.0


def tokens(text: str | None) -> list[bytes]:
    """The words of a text, A to Z in lower case, and an empty one as its end."""
    return [*(text or "").encode().lower().split(), b""]


def _texts(batches: Iterator[pa.RecordBatch], size: int = 512) -> Iterator[pa.RecordBatch]:
    return (batch.slice(low, size) for batch in batches for low in range(0, len(batch), size))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts; each task counts before it sends anything."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        seen: Counter[bytes] = Counter()
        for part in _texts(batches):
            for text in part["text"].to_pylist():
                seen.update(tokens(text))
            if len(seen) > WORDS_COUNTED:
                yield flushed()
                seen.clear()
        yield flushed()

    return docs.select("text").mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Network(NamedTuple):
    """Vectors of the classes as context and as prediction, the matrices of the
    last word but one and of the last word, and a bias for each class."""

    context: np.ndarray
    before_last: np.ndarray
    last: np.ndarray
    predicted: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Natural logarithms; a row for each pair of classes, a column for
        each class that may follow."""
        pairs = (self.context @ self.before_last)[:, None, :] + (self.context @ self.last)[None]
        scores = pairs.reshape(-1, pairs.shape[2]) @ self.predicted.T + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(counts: np.ndarray, seed: int = 0) -> Network:
    """Fit a network to ``counts[pair, follower]`` by noise-contrastive
    estimation.  As the classes are few, each step takes the expected noise
    instead of drawing some.  Steps are those of Adam."""
    size, rng = counts.shape[1], np.random.default_rng(seed)
    shares = counts.sum(axis=0) + 0.5
    noise = (NOISE * shares / shares.sum()).astype(np.float32)
    small = [rng.normal(0, 0.1, (size, VECTOR)).astype(np.float32) for _ in range(2)]
    eye = np.eye(VECTOR, dtype=np.float32)
    net = Network(small[0], eye / 2, eye.copy(), small[1], np.log(noise / NOISE))
    mean, spread = [np.zeros_like(part) for part in net], [np.zeros_like(part) for part in net]
    seen = counts.sum(axis=1)
    pairs, total = np.flatnonzero(seen), seen.sum()
    for step in range(1, STEPS + 1 if len(pairs) else 1):
        batch = rng.permutation(pairs)[:BATCH]
        first, second = np.divmod(batch, size)
        older, newer = net.context[first], net.context[second]
        made = older @ net.before_last + newer @ net.last
        # How surely a class is taken for a true follower, not for noise.
        trusted = 1 / (1 + np.exp(np.log(noise) - made @ net.predicted.T - net.bias))
        slope = counts[batch] * (1 - trusted) - seen[batch, None] * noise * trusted
        slope *= len(pairs) / (total * len(batch))
        back = slope @ net.predicted
        context = np.zeros_like(net.context)
        np.add.at(context, first, back @ net.before_last.T)
        np.add.at(context, second, back @ net.last.T)
        for part, slopes, m, v in zip(net, (context, older.T @ back, newer.T @ back, slope.T @ made, slope.sum(axis=0)), mean, spread):
            slopes = slopes - PULL / total * part
            m += 0.1 * (slopes - m)
            v += 0.01 * (slopes**2 - v)
            part += RATE * (1 - step / STEPS) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


class Vocabulary(NamedTuple):
    """Counts of the most frequent words, and the class of every word."""

    held: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    endings: dict[bytes, int]
    # What a word's smoothed count is divided by, for each class.
    sizes: np.ndarray

    def classify(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each word its place among the held ones, or -1, and its class."""
        places = np.fromiter(map(self.held.get, words, repeat(-1)), np.int32, len(words))
        classes = self.classes[places]
        rare = np.flatnonzero(places < 0)
        classes[rare] = [self.endings.get(words[k][-2:], OTHER) for k in rare]
        return places, classes


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Takes the most frequent words to the driver, and the counts of the at
    most 65,792 endings of one or two bytes."""
    words = F.length("word") > 0
    top = counts.filter(words).orderBy(F.desc("n"), "word").limit(WORDS_HELD).collect()
    texts = counts.filter(~words).agg(F.sum("n")).first()[0] or 0
    own = [bytes(row.word) for row in top[:OWN_CLASS]]
    ending = F.substring("word", F.greatest(F.length("word") - 1, F.lit(1)), F.lit(2))
    others = counts.filter(words & ~F.col("word").isin([bytearray(word) for word in own])) if own else counts.filter(words)
    found = [(bytes(row.ending), row.n, row.words) for row in others.groupBy(ending.alias("ending")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).orderBy(F.desc("n"), "ending").collect()]
    endings = {name: FIRST_WORD + OWN_CLASS + k for k, (name, _, _) in enumerate(found[:ENDINGS])}
    # A class of one word is that word; any other has room for one unseen word.
    sizes = np.full(FIRST_WORD + OWN_CLASS + ENDINGS, SMOOTHING)
    sizes[END] += texts
    sizes[FIRST_WORD:FIRST_WORD + len(own)] += [row.n for row in top[:OWN_CLASS]]
    for name, n, distinct in found:
        sizes[endings.get(name, OTHER)] += n + SMOOTHING * distinct
    held = {b"": 0} | {bytes(row.word): k for k, row in enumerate(top, 1)}
    classes = [END] + [FIRST_WORD + k if k < OWN_CLASS else endings.get(bytes(row.word)[-2:], OTHER) for k, row in enumerate(top)]
    # The last entry stands for words that are not held.
    return Vocabulary(held, np.array([texts, *(row.n for row in top), 0], np.float64), np.array([*classes, OTHER], np.int64), endings, sizes)


def _pairs_and_followers(classes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each token of texts that begin at ``starts``: the two classes before
    it and its own, as one number."""
    last, before_last = np.roll(classes, 1), np.roll(classes, 2)
    last[starts] = before_last[starts] = START
    after = starts[starts + 1 < len(classes)] + 1
    before_last[after] = START
    return (before_last * size + last) * size + classes


def _tokenized(part: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
    """All tokens of some texts, and where each text begins."""
    found = [tokens(text) for text in part["text"].to_pylist()]
    return list(chain.from_iterable(found)), np.cumsum([0, *map(len, found)])[:-1]


def count_followers(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each pair of classes, over all texts."""
    size = len(vocabulary.sizes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size**3, np.int32)
        for part in _texts(batches):
            words, starts = _tokenized(part)
            which, times = np.unique(_pairs_and_followers(vocabulary.classify(words)[1], starts, size), return_counts=True)
            seen[which] += times
        which = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(which.astype(np.int32)), pa.array(seen[which].astype(np.int64))], ["which", "n"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, times = batch["which"].to_numpy().tobytes(), batch["n"].to_numpy().astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([which], pa.binary()), pa.array([times], pa.binary())], ["which", "n"])

    sums = docs.select("text").mapInArrow(counted, "which int, n bigint").groupBy("which").agg(F.sum("n").alias("n"))
    counts = np.zeros(size**3, np.float32)
    # The driver takes one partition after another, thousands of counts to a row.
    for row in sums.mapInArrow(packed, "which binary, n binary").toLocalIterator():
        counts[np.frombuffer(row.which, np.int32)] = np.frombuffer(row.n, np.float32)
    return counts.reshape(-1, size)


class Model(NamedTuple):
    """A fitted model; ``counts`` (word, n) is a stored table of every word."""

    network: Network
    vocabulary: Vocabulary
    counts: DataFrame
    tokens: int
    distinct: int


def fit(docs: DataFrame) -> Model:
    """Learn from all texts of ``docs``, which needs a column ``text``; null
    texts count as empty.  Without any text, all classes are equally likely."""
    counts = materialize(count_words(docs), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = build_vocabulary(counts)
    return Model(train(count_followers(docs, vocabulary)), vocabulary, counts, *total)


@lru_cache(1)
def _class_scores(shape: tuple[int, int], *parts: bytes) -> np.ndarray:
    """The network's log10 probabilities, kept by a worker between tasks."""
    size, vector = shape
    shapes = [(size, vector), (vector, vector), (vector, vector), (size, vector), (size,)]
    net = Network(*[np.frombuffer(part, np.float32).reshape(of) for part, of in zip(parts, shapes)])
    return (net.log_probabilities() / np.log(10)).ravel()


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every document.

    Scores are log10 probabilities of the whole text, its end included:
    ``score`` by the model, ``base_score`` by smoothed word frequencies alone.
    ``n_known`` tokens occur in the training texts.  ``docs`` needs ``doc_id``
    and ``text``; other columns are ignored, null texts count as empty, and
    repeated or null ids keep a row each.
    """
    vocabulary, shape = model.vocabulary, model.network.context.shape
    parts = [part.astype(np.float32).tobytes() for part in model.network]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes_after = _class_scores(shape, *parts)
        seen = np.log10(vocabulary.counts + SMOOTHING)
        seen[-1] = 0
        sizes = np.log10(vocabulary.sizes)
        for part in _texts(batches):
            words, starts = _tokenized(part)
            places, classes = vocabulary.classify(words)
            frequencies = seen[places]
            by_model = classes_after[_pairs_and_followers(classes, starts, shape[0])] - sizes[classes] + frequencies
            rare = np.flatnonzero(places < 0)
            sums = [np.add.reduceat(values, starts) for values in (np.ones_like(places, np.int64), (vocabulary.counts[places] > 0).astype(np.int64), frequencies, by_model)]
            left = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, [*starts, len(words)]).astype(np.int32)),
                                            pa.array([words[k] for k in rare], pa.binary()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, sums), left], ["doc_id", "n_tokens", "n_known", "frequencies", "by_model", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        scored, f"doc_id {kind}, n_tokens bigint, n_known bigint, frequencies double, by_model double, rare array<binary>")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # The words that workers do not hold are rare, so no key of this join is hot.
    count = F.coalesce("n", F.lit(0))
    rare = rows.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left").groupBy("row").agg(
        F.count_if(count > 0).alias("more_known"), F.sum(F.log10(count + SMOOTHING)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    whole = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("frequencies") + more - F.col("n_tokens") * whole).alias("base_score"), (F.col("by_model") + more).alias("score"))


def held_out() -> F.Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(docs.filter(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                                     "base_score", "score")
