"""Where passages repeat across documents: what the exact-substring removers share.

A text is a sequence of units (bytes or words).  A *window* is a fixed number
of consecutive units.  Comparing every window of every text would multiply the
data, so windows are bundled by content: each window picks as its *anchor* the
short stretch inside it with the smallest hash (the first of equals), and
neighbouring windows with the same anchor form one *run*.  Equal windows have
equal anchors at equal distances, so

* a run whose anchor occurs nowhere else holds no repeated window;
* runs that are equal as a whole repeat in every window;
* only different runs with equal anchors need their texts compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import Staged, map_texts, stage

RUN_SCHEMA = "anchor bigint, context bigint, doc_id bigint, start bigint, windows int, ahead int"
PIECE_SCHEMA = f"{RUN_SCHEMA}, copies bigint, piece binary"
SPAN_SCHEMA = "doc_id bigint, first bigint, last bigint"

# Texts are hashed in stretches of this many windows; a position within a
# stretch then fits the low bits of an anchor's rank.
STRETCH = 1 << 19
POSITION = np.uint64((1 << 20) - 1)
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
# Bits that mark keys: 16 MB, whatever the number of keys.
MARKS = 1 << 27


class Unit(NamedTuple):
    """How a text is cut: ``read`` gives a 64-bit code per unit, and the
    byte offsets where each starts and ends."""

    read: Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Scheme(NamedTuple):
    """Windows of ``window`` units, with anchors of ``anchor`` units."""

    unit: Unit
    window: int
    anchor: int


def encoded(text: str | None) -> bytes:
    """The text's UTF-8 bytes; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.ones(STRETCH + 4096, np.uint64)
        filled = 1
        while filled < len(table):
            more = min(filled, len(table) - filled)
            table[filled:filled + more] = table[:more] * np.uint64(pow(base, filled, 1 << 64))
            filled += more
        tables.append(table)
    return tables[0], tables[1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Other numbers in place of some, each always the same, evenly spread."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(32))


def _sums(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``_hashes`` takes the hash of any stretch."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers()[0][:len(codes)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * _powers()[1][starts])


def rolling_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every stretch of ``size`` characters; equal stretches have
    equal hashes wherever they stand."""
    wide = mixed((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
    parts = [wide[start:start + STRETCH] for start in range(0, len(wide) - size + 1, STRETCH - size + 1)]
    return np.concatenate([_hashes(_sums(part), slice(0, len(part) - size + 1), slice(size, None)) for part in parts])


def read_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    where = np.arange(len(data))
    return BYTE_CODES[np.frombuffer(data, np.uint8)], where, where + 1


def read_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words are what ASCII white space separates."""
    raw = np.frombuffer(data, np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[raw], [True]]).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    codes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        # As many words as fit one stretch; a longer word is hashed alone.
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + STRETCH, "right")))
        low, high = starts[first], ends[last - 1]
        if high - low > STRETCH:
            codes[first] = np.uint64(_long_code(data[low:high]))
        else:
            codes[first:last] = _hashes(_sums(BYTE_CODES[raw[low:high]]), starts[first:last] - low, ends[first:last] - low)
        first = last
    return codes, starts, ends


def _long_code(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


BYTES, WORDS = Unit(read_bytes), Unit(read_words)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    out, done = values, 1
    while done * 2 <= width:
        out = np.minimum(out[:-done], out[done:])
        done *= 2
    if done < width:
        keep = len(values) - width + 1
        out = np.minimum(out[:keep], out[width - done:width - done + keep])
    return out


def runs(codes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The runs of one text as columns: hash of the anchor, hash of the whole
    run, first window, number of windows, and units from there to the anchor."""
    found = []
    for low in range(0, len(codes) - window + 1, STRETCH):
        part = codes[low:low + STRETCH + window - 1]
        sums = _sums(part)
        at = np.arange(len(part) - anchor + 1)
        hashes = _hashes(sums, at, at + anchor)
        lowest = sliding_min((hashes & ~POSITION) | at.astype(np.uint64), window - anchor + 1) & POSITION
        first = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
        count = np.diff(np.append(first, len(lowest)))
        place = lowest[first].astype(np.int64)
        found.append((hashes[place].view(np.int64), _hashes(sums, first, first + count - 1 + window).view(np.int64),
                      first + low, count, place - first))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(column) for column in zip(*found))


def find_runs(docs: DataFrame, scheme: Scheme) -> DataFrame:
    """All runs of all texts, as RUN_SCHEMA."""
    unit, window, anchor = scheme

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 512):
                part = batch.slice(low, 512)
                each = [runs(unit.read(encoded(text.as_py()))[0], window, anchor) for text in part["text"]]
                ids = np.repeat(part["doc_id"].to_numpy(zero_copy_only=False), [len(columns[0]) for columns in each])
                anchors, contexts, starts, counts, ahead = (np.concatenate(column) for column in zip(*each))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors), pa.array(contexts), pa.array(ids, pa.int64()), pa.array(starts), pa.array(counts.astype(np.int32)),
                     pa.array(ahead.astype(np.int32))],
                    ["anchor", "context", "doc_id", "start", "windows", "ahead"])

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), found, RUN_SCHEMA)


def may_be_among(rows: DataFrame, name: str, keys: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: false only where the bigint column
    ``name`` is surely not in the column of that name of ``keys``.

    Every key sets one bit of a map of fixed size, which is small enough to send
    to all tasks; what has no bit set then need not be shuffled to meet ``keys``.
    With far more keys than bits all rows are flagged, which costs time only.
    """
    def place(of: DataFrame) -> Column:
        return F.pmod(F.xxhash64(of[name]), F.lit(MARKS)) + 1

    maps = keys.groupBy(F.bitmap_bucket_number(place(keys)).alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place(keys))).alias("_bits"))
    bit = F.bitmap_bit_position(place(rows))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(maps), F.bitmap_bucket_number(place(rows)) == F.col("_part"), "left").select(*rows.columns, marked.alias(flag))


class Repeats(NamedTuple):
    """``live``: runs whose anchor occurs more than once.  ``different``: each
    different run among them once, at its first place, with how many
    ``copies`` it has.  ``rivals``: how many different runs share an anchor,
    for anchors with more than one."""

    live: DataFrame
    different: DataFrame
    rivals: DataFrame
    stored: list[Staged]

    def drop(self) -> None:
        """Delete the stored tables, once nothing will read them again."""
        for table in self.stored:
            table.drop()

    def to_compare(self) -> DataFrame:
        """Different runs with equal anchors, with their number ``rivals``."""
        return self.different.join(self.rivals, "anchor")


def repeated_runs(docs: DataFrame, scheme: Scheme) -> Repeats:
    """Finds repeats by counting anchors, then runs.

    Both counts are summed within tasks first, and stored before they are
    joined back: adaptive execution can then split the join where a passage
    is in a third of all documents.
    """
    found = find_runs(docs, scheme)
    often = stage(found.groupBy("anchor").count().filter("count > 1").select("anchor"), "repeated-anchors")
    likely = may_be_among(found, "anchor", often.rows, "likely").filter("likely")
    live = stage(likely.join(often.rows, "anchor").select(*found.columns), "repeated-runs")
    often.drop()
    contexts = live.rows.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows", "ahead")).alias("first"))
    different = stage(contexts.select("anchor", "context", "first.*", "copies"), "different-runs")
    rivals = stage(different.rows.groupBy("anchor").agg(F.count("*").alias("rivals")).filter("rivals > 1"), "rival-runs")
    return Repeats(live.rows, different.rows, rivals.rows, [live, different, rivals])


def cut_pieces(docs: DataFrame, wanted: DataFrame, scheme: Scheme,
               then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter, schema: str = PIECE_SCHEMA) -> DataFrame:
    """The text of each wanted run, as PIECE_SCHEMA; a document is read once
    for all of its runs.  ``then`` works on in the same Python process and
    makes rows of ``schema`` of them."""
    unit, window, _ = scheme
    fields = ["anchor", "context", "start", "windows", "ahead", "copies"]
    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()),
                            ("windows", pa.int32()), ("ahead", pa.int32()), ("copies", pa.int64()), ("piece", pa.binary())])
        for batch in batches:
            for low in range(0, len(batch), 256):
                part, rows = batch.slice(low, 256), []
                for doc_id, text, places in zip(part["doc_id"], part["text"], part["wanted"]):
                    data = encoded(text.as_py())
                    _, starts, ends = unit.read(data)
                    for place in places.as_py():
                        end = ends[place["start"] + place["windows"] + window - 2]
                        rows.append(place | {"doc_id": doc_id.as_py(), "piece": data[starts[place["start"]]:end]})
                yield pa.RecordBatch.from_pylist(rows, schema)

    texts = may_be_among(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", wanted, "likely").filter("likely")
    return map_texts(texts.join(by_doc, "doc_id").select("doc_id", "text", "wanted"), lambda batches: then(cut(batches)), schema)


def crowded_spans(pieces: DataFrame, scheme: Scheme, first_stays: bool) -> DataFrame:
    """Repeated windows of runs that share their anchor with too many others
    to be held in one task: every window goes by its own hash, and copies are
    summed within tasks before they meet."""
    unit, window, _ = scheme

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                codes = unit.read(batch["piece"][row].as_py())[0]
                first = np.arange(len(codes) - window + 1)
                hashes = _hashes(_sums(codes), first, first + window).view(np.int64)
                same = [pa.array(np.full(len(first), batch[name][row].as_py())) for name in ("anchor", "doc_id", "copies")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(first + batch["start"][row].as_py()), pa.array(hashes)],
                                                 ["anchor", "doc_id", "copies", "first", "window"])

    each = pieces.mapInArrow(windows, "anchor bigint, doc_id bigint, copies bigint, first bigint, window bigint")
    known = each.groupBy("anchor", "window").agg(F.sum("copies").alias("total"), F.min(F.struct("doc_id", "first")).alias("earliest"))
    again = F.col("total") > 1
    if first_stays:
        again &= F.struct("doc_id", "first") != F.col("earliest")
    return each.join(known.filter("total > 1"), ["anchor", "window"]).filter(again).select("doc_id", "first", F.col("first").alias("last"))


def joined_windows(found: list[tuple[np.ndarray, np.ndarray]], rows: pd.DataFrame) -> pd.DataFrame:
    """Single windows (row of ``rows``, window within that run) as spans of
    consecutive windows (doc_id, first, last)."""
    row, at = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((at, row))
    row, at = row[order], at[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)
    begin, end = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(row)])
    start = rows["start"].to_numpy()[row]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row[begin]], "first": (start + at)[begin], "last": (start + at)[end]})


def covered(spans: list[dict] | None, units: int, window: int) -> np.ndarray:
    """Which units lie in a window that starts within one of the spans."""
    change = np.zeros(units + 1, np.int64)
    for span in spans or []:
        change[span["first"]] += 1
        change[span["last"] + window] -= 1
    return np.cumsum(change[:-1]) > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document (doc_id, text) with the array of its spans, or null.
    Only texts that may have spans are shuffled."""
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    texts = may_be_among(docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", spans, "likely")
    whole = texts.filter("not likely").select("doc_id", "text", F.lit(None).cast(by_doc.schema["spans"].dataType).alias("spans"))
    return texts.filter("likely").join(by_doc, "doc_id", "left").select("doc_id", "text", "spans").union(whole)
