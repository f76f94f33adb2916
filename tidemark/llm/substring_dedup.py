"""Removes passages of words that an earlier document already holds.

Suffixes (a text from some word on) are split into groups by a prefix, and a
suffix tree per group shows the repeats: a node at depth d stands for all
suffixes that share their next d words.  Prefixes have variable length: a
group normally shares the few words of an anchor (see ``repeats``); where more
suffixes share them than a task should hold, the group is split by the whole
window instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.repeats import (SPAN_SCHEMA, WORDS, Scheme, covered, crowded_spans, cut_pieces, encoded, joined_windows, read_words,
                                  repeated_runs, with_spans)
from tidemark.session import map_texts, stage

ANCHOR_WORDS = 5
# Suffixes that share a prefix and are held in one task at once.
GROUP_SUFFIXES = 20_000
# Suffixes of several groups whose trees are built together.
BATCH_SUFFIXES = 50_000


def _levels(words: np.ndarray, roots: np.ndarray, depth: int) -> list[np.ndarray]:
    """Tree nodes of all rows by depth: rows have the same node at depth d if
    they have the same root and the same first d words."""
    levels = [roots]
    distinct = int(words.max(initial=0)) + 1
    for d in range(depth):
        levels.append(np.unique(levels[-1] * distinct + words[:, d], return_inverse=True)[1])
    return levels


def later_windows(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """The windows of some runs that another run's text holds earlier.

    Builds the suffix trees of whole groups (equal ``anchor``).  A window that
    starts k words before its anchor is repeated when another suffix shares
    its node at depth ``window - k`` and its k words before the anchor, which
    a second tree over the words before the anchor shows.
    """
    rows = rows.assign(place=rows["start"] + rows["ahead"]).sort_values(["doc_id", "place"], ignore_index=True)
    ahead, windows = rows["ahead"].to_numpy(np.int64), rows["windows"].to_numpy(np.int64)
    codes = [read_words(piece)[0] for piece in rows["piece"]]
    numbers = np.unique(np.concatenate(codes), return_inverse=True)[1] + 1
    lengths = np.array([len(code) for code in codes])
    begin = np.cumsum(lengths) - lengths
    step = np.arange(window)

    def table(at: np.ndarray, inside: np.ndarray) -> np.ndarray:
        return np.where(inside, numbers[np.where(inside, begin[:, None] + at, 0)], 0)

    after, before = ahead[:, None] + step, ahead[:, None] - 1 - step
    roots = np.unique(rows["anchor"].to_numpy(), return_inverse=True)[1]
    right = _levels(table(after, after < lengths[:, None]), roots, window)
    left = _levels(table(before, before >= 0), roots, int(ahead.max()))
    found = []
    for k in range(int(ahead.max()) + 1):
        here = np.flatnonzero((ahead >= k) & (ahead - k < windows))
        node = right[window - k][here] * len(rows) + left[k][here]
        later = np.ones(len(here), bool)
        later[np.unique(node, return_index=True)[1]] = False
        found.append((here[later], ahead[here[later]] - k))
    return joined_windows(found, rows)


def _group_spans(pieces: DataFrame, window: int) -> DataFrame:
    """``later_windows`` of all groups: each task takes its groups in order
    and builds the trees of a bounded number of suffixes at a time."""

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BATCH_SUFFIXES:
                rows = pd.concat(held, ignore_index=True)
                complete = rows["anchor"] != rows["anchor"].iloc[-1]
                if complete.any():
                    yield later_windows(rows[complete], window)
                held = [rows[~complete]]
        if held:
            yield later_windows(pd.concat(held, ignore_index=True), window)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(spans, SPAN_SCHEMA)


def remove_repeated_passages(docs: DataFrame, window: int = 20, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Remove every word covered by ``window`` words that also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    document; all windows are judged on the texts as given.  ``docs`` needs
    ``doc_id`` (bigint, unique) and ``text``; other columns are ignored.

    Returns (doc_id, n_words, n_removed, kept), one row per document: kept
    words joined by one space.  Null, empty and blank texts have no words and
    keep the empty string; texts shorter than a window stay whole.
    """
    scheme = Scheme(WORDS, window, min(ANCHOR_WORDS, window))
    repeats = repeated_runs(docs, scheme)
    firsts = repeats.different.filter("copies > 1").select("anchor", "context", F.col("doc_id").alias("first_doc"), F.col("start").alias("first_start"))
    copies = (repeats.live.join(firsts, ["anchor", "context"])
              .filter("doc_id != first_doc or start != first_start")
              .select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last")))
    rivals = repeats.to_compare()
    alike = _group_spans(cut_pieces(docs, rivals.filter(F.col("rivals") <= group_suffixes), scheme), window)
    crowded = rivals.filter(F.col("rivals") > group_suffixes)
    spans = copies.union(alike)
    if not crowded.isEmpty():
        spans = spans.union(crowded_spans(cut_pieces(docs, crowded.withColumn("copies", F.lit(1).cast("bigint")), scheme), scheme, first_stays=True))
    spans = stage(spans, "repeated-passages").rows
    repeats.drop()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 512):
                part, rows = batch.slice(low, 512), []
                for text, found in zip(part["text"], part["spans"]):
                    words = encoded(text.as_py()).split()
                    gone = covered(found.as_py(), len(words), window)
                    rows.append((len(words), int(gone.sum()), b" ".join(word for word, out in zip(words, gone.tolist()) if not out)))
                counts, removed, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return (map_texts(with_spans(docs, spans), kept, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and the SHA-256 of what is kept when
    passages of 20 words that an earlier document holds are removed."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
