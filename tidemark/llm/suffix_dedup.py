"""Removes byte passages that occur more than once, by sorting suffixes.

Suffixes that share an anchor (see ``repeats``) are sorted across the cluster
by merging.  Each task sorts its own suffixes and sends them on in *runs* that
store, for every suffix, only how many bytes it shares with the one before and
the rest.  The receiving task merges the runs with a loser tree that carries
these shared lengths along, so bytes known to be equal are not compared again.
The merge yields sorted order and the shared length of all neighbours: the
longest common prefixes of a suffix array, from which repeats are read off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.repeats import (BYTES, SPAN_SCHEMA, Scheme, covered, crowded_spans, cut_pieces, encoded, joined_windows, mixed,
                                  repeated_runs, with_spans)
from tidemark.session import map_texts, stage

ANCHOR_BYTES = 64
# Suffixes that share an anchor and are held in one task at once.
GROUP_SUFFIXES = 10_000
# Suffixes that one task merges, about.
PART_SUFFIXES = 10_000
# Suffixes that one task sorts at once, about.
RUN_SUFFIXES = 10_000
KEY = 8
RUN_SCHEMA = ("part int, shared array<int>, rest array<binary>, before array<binary>, doc_id array<bigint>, start array<bigint>, "
              "windows array<int>, copies array<bigint>")
RUN_FIELDS = pa.schema([("part", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())), ("before", pa.list_(pa.binary())),
                        ("doc_id", pa.list_(pa.int64())), ("start", pa.list_(pa.int64())), ("windows", pa.list_(pa.int32())),
                        ("copies", pa.list_(pa.int64()))])


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    end, step = min(len(a), len(b)), 16
    while known < end and a[known:known + step] == b[known:known + step]:
        known += step
        step *= 2
    while step > 1 and known < end:
        step //= 2
        if a[known:known + step] == b[known:known + step]:
            known += step
    return min(known, end)


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as lengths shared with the string before, and the rest."""
    shared = [0, *map(common_prefix, suffixes, suffixes[1:])]
    return shared[:len(suffixes)], [suffix[length:] for suffix, length in zip(suffixes, shared)]


class _Head:
    """The next string of a run, and how many bytes it shares with the string
    merged last."""

    __slots__ = ("entries", "number", "suffix", "shared", "row")

    def __init__(self, number: int, entries: Iterator[tuple[int, bytes]]):
        self.entries, self.number, self.suffix, self.row = entries, number, b"", -1
        self.advance()

    def advance(self) -> None:
        entry = next(self.entries, None)
        if entry is None:
            self.suffix, self.shared = None, -1
        else:
            self.shared, rest = entry
            self.suffix = self.suffix[:self.shared] + rest
            self.row += 1


def _play(a: _Head, b: _Head) -> tuple[_Head, _Head]:
    """(winner, loser); the winner comes first in order.  Of two strings that
    follow the last merged one, that which shares more with it is smaller.
    Only equal lengths need a look at the bytes, from there on."""
    if a.shared != b.shared or a.suffix is None:
        return (a, b) if a.shared > b.shared else (b, a)
    same = common_prefix(a.suffix, b.suffix, a.shared)
    if a.suffix[same:same + 1] <= b.suffix[same:same + 1]:
        b.shared = same
        return a, b
    a.shared = same
    return b, a


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs: (run, position in the run, length shared with
    the string before) in sorted order."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads = [_Head(k, zip(*runs[k]) if k < len(runs) else iter(())) for k in range(size)]
    losers: list[_Head | None] = [None] * size
    winners = heads
    while len(winners) > 1:
        level = len(winners) // 2
        played = [_play(winners[2 * k], winners[2 * k + 1]) for k in range(level)]
        losers[level:2 * level] = [loser for _, loser in played]
        winners = [winner for winner, _ in played]
    head = winners[0]
    while head.suffix is not None:
        yield head.number, head.row, head.shared
        node = (head.number + size) // 2
        head.advance()
        while node:
            head, losers[node] = _play(head, losers[node])
            node //= 2


def _tables(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pd.DataFrame]:
    """The rows of some batches, at least so many at once but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= least:
            yield pa.Table.from_batches(held).to_pandas()
            held = []
    if held:
        yield pa.Table.from_batches(held).to_pandas()


def _send_runs(docs: DataFrame, wanted: DataFrame, scheme: Scheme, parts: int) -> DataFrame:
    """Each task's suffixes, sorted and front-coded, one run per receiving
    part.  Strings start with the anchor's hash, whose range gives the part:
    all suffixes of an anchor meet, and parts are about equal."""

    def runs(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tables(pieces, RUN_SUFFIXES):
            # Anchors have the lowest hashes of their windows; mixed again,
            # they spread evenly.
            keys = mixed(rows["anchor"].to_numpy().view(np.uint64))
            rows["suffix"] = [key.tobytes() + piece[ahead:] for key, piece, ahead in zip(keys.astype(">u8"), rows["piece"], rows["ahead"])]
            rows["before"] = [piece[:ahead][::-1] for piece, ahead in zip(rows["piece"], rows["ahead"])]
            rows["part"] = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            out = []
            for part, run in rows.sort_values("suffix").groupby("part"):
                shared, rest = front_coded(run["suffix"].tolist())
                out.append((part, shared, rest, *(run[name].tolist() for name in ("before", "doc_id", "start", "windows", "copies"))))
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*out), RUN_FIELDS)], schema=RUN_FIELDS)

    return cut_pieces(docs, wanted, scheme, runs, RUN_SCHEMA)


def repeated_windows(runs: pd.DataFrame, window: int) -> pd.DataFrame:
    """Merge the runs of one part and read off the repeated windows.

    A window that starts k bytes before its anchor is repeated when another
    suffix of that anchor shares ``window - k`` bytes from the anchor on and
    k bytes before it.  In sorted order, suffixes that share a length are
    neighbours, so both are cuts where the shared length falls below it.
    """
    merged = np.array(list(merge_runs(list(zip(runs["shared"], runs["rest"])))), np.int64).reshape(-1, 3)
    begin = np.cumsum([0, *map(len, runs["shared"])])[:-1]
    order = begin[merged[:, 0]] + merged[:, 1]
    flat = {name: np.concatenate(runs[name].to_numpy()) for name in ("doc_id", "start", "windows", "copies")}
    rows = pd.DataFrame({name: column[order] for name, column in flat.items()})
    before = [text for run in runs["before"] for text in run]
    before = [before[k] for k in order]
    shared_after = merged[:, 2] - KEY
    group = np.cumsum(shared_after < 0)
    by_left = np.array(sorted(range(len(before)), key=lambda k: (group[k], before[k])), np.int64)
    shared_before = np.array([-1, *(common_prefix(before[a], before[b]) if group[a] == group[b] else -1 for a, b in zip(by_left, by_left[1:]))])
    ahead, windows, single = np.array([len(text) for text in before]), rows["windows"].to_numpy(), rows["copies"].to_numpy() == 1
    found, left = [], np.empty(len(rows), np.int64)
    for k in range(int(ahead.max(initial=0)) + 1):
        here = np.flatnonzero((ahead >= k) & (ahead - k < windows))
        right = np.cumsum(shared_after < window - k)
        left[by_left] = np.cumsum(shared_before < k)
        _, same, count = np.unique(right[here] * (len(rows) + 1) + left[here], return_inverse=True, return_counts=True)
        again = here[(count[same] > 1) & single[here]]
        found.append((again, ahead[again] - k))
    return joined_windows(found, rows)


def remove_repeated_bytes(docs: DataFrame, window: int = 400, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Remove every byte covered by ``window`` bytes that occur anywhere else.

    All places of a repeated string go, the first included; overlaps within
    one document count, and strings are judged on the texts as given.  ``docs``
    needs ``doc_id`` (bigint, unique) and ``text``; other columns are ignored.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept), one row per document:
    ``n_spans`` counts the gaps, ``kept`` holds the remaining UTF-8 bytes,
    which may begin or end within a character.  Null counts as empty; texts
    shorter than a window stay whole.
    """
    scheme = Scheme(BYTES, window, min(ANCHOR_BYTES, window))
    repeats = repeated_runs(docs, scheme)
    copies = (repeats.live.join(repeats.different.filter("copies > 1").select("anchor", "context"), ["anchor", "context"])
              .select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last")))
    rivals = repeats.to_compare()
    few = rivals.filter(F.col("rivals") <= group_suffixes)
    parts = few.count() // PART_SUFFIXES + 1
    sent = _send_runs(docs, few, scheme, parts)
    alike = sent.groupBy("part").applyInPandas(lambda runs: repeated_windows(runs, window), SPAN_SCHEMA)
    spans = copies.union(alike)
    crowded = rivals.filter(F.col("rivals") > group_suffixes)
    if not crowded.isEmpty():
        spans = spans.union(crowded_spans(cut_pieces(docs, crowded, scheme), scheme, first_stays=False))
    spans = stage(spans, "repeated-strings").rows
    repeats.drop()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 512):
                part, rows = batch.slice(low, 512), []
                for text, found in zip(part["text"], part["spans"]):
                    data = np.frombuffer(encoded(text.as_py()), np.uint8)
                    gone = covered(found.as_py(), len(data), window)
                    gaps = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    rows.append((len(data), int(gone.sum()), gaps, data[~gone].tobytes()))
                sizes, removed, gaps, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(column, pa.int64()) for column in (sizes, removed, gaps)), pa.array(texts, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_texts(with_spans(docs, spans), kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte counts and the SHA-256 of what is kept when
    strings of 400 bytes that occur more than once are removed."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
