"""Removes lines that an earlier line repeats, exactly or up to a few edits.

How many edits are allowed grows with the line.  A line is split into one
segment more than edits are allowed, so a near-equal line still holds one of
the segments, unspoilt and not far from its old place.  Lines are indexed by
their segments; as long a line or a longer one probes this index with its own
substrings around each place.  What meets is verified by a banded, bit-parallel
edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.repeats import may_be_among, mixed, rolling_hashes, sliding_min
from tidemark.session import map_texts, stage

# Shorter lines are near others by chance; only their exact repeats are removed.
LEAST_CHARS = 24
# Lines are hashed together up to so many characters.
CHARS_AT_ONCE = 1 << 18
# Longer stretches tell runs apart no better.
LONGEST_STRETCH = 24


def allowed_edits(length: int) -> int:
    """Edits between near-equal lines, the shorter of this length: one per 20
    characters up to 100, then growing with the square root (10 for 400, 15 for
    1,000), as long texts share ever more short runs by chance."""
    return min(length // 20, isqrt(length) // 2)


def least_length(edits: int) -> int:
    """The shortest line for which so many edits are allowed."""
    return max(LEAST_CHARS, 20 * edits, 4 * edits * edits)


def segment_keys(lines: list[str], max_edits: int | None, probing: bool) -> tuple[np.ndarray, np.ndarray]:
    """(index of the line, key) of the segments of each line or, for
    ``probing``, of all its other substrings that could be a segment of a
    near-equal line that is no longer.

    Lengths with the same allowance form a band whose segments are equally long.
    Some segment is unspoilt with exactly as many edits before it as there are
    segments before it, so segment i has moved by i characters at most.  The
    smallest hash of the stretches in a segment stands for it, as neighbouring
    substrings then mostly have the same key.
    """
    lengths = np.array([len(line) for line in lines])
    order = np.argsort(lengths, kind="stable")
    lengths = lengths[order]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for band in range(1, allowed_edits(int(lengths[-1])) + 1):
        most, least = band if max_edits is None else max_edits, least_length(band)
        low, high = np.searchsorted(lengths, [least, least_length(band + 1) + (most if probing else 0)])
        if low == high:
            continue
        size = least // (most + 1)
        stretch = min(size // 2 + 1, LONGEST_STRETCH)
        # Segments and what could be one stand in this part of the line.
        parts = [lines[k][:least + most] for k in order[low:high]]
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(part) for part in parts])
        starts = np.concatenate([[0], ends[:-1]])
        lowest = sliding_min(rolling_hashes(codes, stretch), size - stretch + 1)
        segment = np.arange(most + 1)
        if probing:
            segment = np.repeat(segment, 2 * segment + 1)
        first = np.searchsorted(segment, segment)
        moves = np.arange(len(segment)) - first - segment if probing else 0
        values = lowest[np.minimum(starts[:, None] + np.maximum(segment * size + moves, 0), ends[:, None] - size)]
        new = np.concatenate([np.ones((len(values), 1), bool), values[:, 1:] != values[:, :-1]], 1)
        new[:, first] = True
        if probing:
            # Its own segments are in the index already.
            indexed = lengths[low:high] < least_length(band + 1)
            new &= ~(indexed[:, None] & (values == values[:, first + segment]))
        owner, column = np.nonzero(new)
        kind = (np.uint64(band << 32) + segment.astype(np.uint64))[column]
        found.append((order[low + owner], mixed(values[owner, column] + kind).view(np.int64)))
    owner, key = (np.concatenate(column) for column in zip(*found))
    return owner, key


def letter_counts(lines: list[str]) -> np.ndarray:
    """How often letters of each of eight classes occur in a line, modulo 16,
    packed in 32 bits."""
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(lines)) * 8, [len(line) for line in lines])
    counts = np.bincount(owner + (codes & 7), minlength=8 * len(lines)).reshape(-1, 8) & 15
    return (counts << np.arange(0, 32, 4)).sum(1)


def letters_apart(a: Column, b: Column) -> Column:
    """The least sum of differences that two ``letter_counts`` leave open.
    An edit adds two at most."""
    apart = F.lit(0)
    for shift in range(0, 32, 4):
        more = (F.shiftright(a, shift) - F.shiftright(b, shift)).bitwiseAND(15)
        apart += F.least(more, 16 - more)
    return apart


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether ``most`` edits turn ``a`` into ``b``.

    Of the table of distances between beginnings of both texts, only the cells up
    to ``most`` off the diagonal are kept, one column at a time: bits say where
    the distance grows or falls from a cell to the next.  Along the diagonal that
    ends with both texts the distance never falls, so it decides early.
    """
    if len(a) > len(b):
        a, b = b, a
    edits = len(b) - len(a)
    if edits > most:
        return False
    top, every, end = 1 << 2 * most, (2 << 2 * most) - 1, edits + most
    # Where each letter stands in the part of b beside the diagonal, as of a column.
    places: dict[str, tuple[int, int]] = {}
    for k, letter in enumerate(b[:most]):
        places[letter] = (places.get(letter, (0, 0))[0] | 1 << (k + most), 0)
    falls = (2 << most) - 1
    grows = every ^ falls
    for i, letter in enumerate(a):
        if i + most < len(b):
            bits, column = places.get(b[i + most], (0, 0))
            places[b[i + most]] = (bits >> (i - column) | top, i)
        bits, column = places.get(letter, (0, 0))
        same = bits >> (i - column)
        grows, falls = grows >> 1 | top, falls >> 1
        level = ((((same & grows) + grows) ^ grows) | same | falls) & every
        edits += not level >> end & 1
        if edits > most:
            return False
        beside = (falls | every ^ (level | grows)) << 1 | 1
        grows, falls = ((level & grows) << 1 | ~(level | beside)) & every, level & beside
    return True


def near_equal(a: str, b: str, most: int) -> bool:
    """``within_edits`` after common ends are cut off, which keeps the answer."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    a, b = a[low:], b[low:]
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[len(a) - middle:] == b[len(b) - middle:] else (low, middle - 1)
    return within_edits(a[:len(a) - low], b[:len(b) - low], most)


def _long(line: str) -> bool:
    return len(line) >= LEAST_CHARS


def _telling(line: str) -> bool:
    """Whether a repeat of the line is no chance: not so for short lines that
    are blank or a single word."""
    return _long(line) or len(line.split(None, 1)) > 1


def _in_portions(batches: Iterator[pa.RecordBatch], wanted: Callable[[str], bool]) -> Iterator[list[tuple[int, int, str]]]:
    """(doc_id, number, line) of every wanted line that is not yet ``_gone``."""
    rows, held = [], 0
    for batch in batches:
        gone = batch["_gone"] if "_gone" in batch.schema.names else pa.nulls(len(batch))
        for doc_id, text, numbers in zip(batch["doc_id"], batch["text"], gone):
            skipped = set(numbers.as_py() or ())
            for number, line in enumerate((text.as_py() or "").split("\n")):
                if number not in skipped and wanted(line):
                    if rows and held + len(line) > CHARS_AT_ONCE:
                        yield rows
                        rows, held = [], 0
                    rows.append((doc_id.as_py(), number, line))
                    held += len(line)
    if rows:
        yield rows


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, number, line, proof) of every line but short blank ones and
    single words: two hashes stand for its text."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_portions(batches, _telling):
            ids, numbers, lines = zip(*rows)
            proofs = b"".join(xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass")) for line in lines)
            both = np.frombuffer(proofs, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(both[:, 0]), pa.array(both[:, 1])],
                                             ["doc_id", "number", "line", "proof"])

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), found, "doc_id bigint, number int, line bigint, proof bigint")


def _keys(docs: DataFrame, max_edits: int | None, probing: bool) -> DataFrame:
    """The ``segment_keys`` of every line that is left, with the line's place,
    length and ``letter_counts``."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_portions(batches, _long):
            ids, numbers, lines = zip(*rows)
            owner, key = segment_keys(lines, max_edits, probing)
            places = [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array([len(line) for line in lines], pa.int32()),
                      pa.array(letter_counts(lines))]
            yield pa.RecordBatch.from_arrays([pa.array(key), *[column.take(pa.array(owner)) for column in places]],
                                             ["key", "doc_id", "number", "length", "letters"])

    return (map_texts(docs.select(F.col("doc_id").cast("bigint"), "text", "_gone"), found, "key bigint, doc_id bigint, number int, length int, letters bigint")
            .select("key", F.struct("doc_id", "number").alias("place"), "length", "letters"))


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each wanted line (doc_id, number)."""
    by_doc = wanted.groupBy("doc_id").agg(F.collect_set("number").alias("numbers"))
    return (docs.select(F.col("doc_id").cast("bigint"), "text").join(by_doc, "doc_id")
            .select("doc_id", F.split("text", "\n").alias("lines"), F.explode("numbers").alias("number"))
            .select("doc_id", "number", F.get("lines", "number").alias("text")))


def exact_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, number) of every line equal to an earlier one."""
    place = F.struct("doc_id", "number")
    known = stage(_lines(docs).groupBy("line", "proof").agg(F.count("*").alias("copies"), F.min(place).alias("first")).filter("copies > 1"),
                  "repeated-lines").rows
    return _lines(docs).join(known, ["line", "proof"]).filter(place != F.col("first")).select("doc_id", "number")


def _near(docs: DataFrame, pairs: DataFrame, max_edits: int | None) -> DataFrame:
    """(doc_id, number) of the ``later`` lines that are within reach of the
    ``earlier`` one of a pair."""
    met = stage(pairs.distinct(), "line-pairs")
    pairs = met.rows
    lines = stage(_texts(docs, pairs.select("earlier.*").union(pairs.select("later.*")).distinct()), "line-texts")
    texts = lines.rows

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            near = [near_equal(a, b, allowed_edits(min(len(a), len(b))) if max_edits is None else max_edits) for a, b in zip(rows["a_text"], rows["b_text"])]
            yield rows.loc[near, ["doc_id", "number"]]

    place = F.struct("doc_id", "number")
    a = texts.select(place.alias("earlier"), F.col("text").alias("a_text"))
    b = texts.select(place.alias("later"), F.col("text").alias("b_text"))
    near = pairs.join(a, "earlier").join(b, "later").select("later.*", "a_text", "b_text").mapInPandas(verified, "doc_id bigint, number int")
    found = stage(near.distinct(), "near-lines").rows
    met.drop()
    lines.drop()
    return found


def near_repeats(docs: DataFrame, max_edits: int | None) -> DataFrame:
    """(doc_id, number) of lines with an earlier one within reach, among those
    not yet ``_gone``, which all differ.

    Each line is first compared with the first line that has a segment in
    common, which settles most variants of a common line.  Settled lines only
    meet lines that are not, so pairs do not grow with the square of the variants.
    """
    def reach(length: str) -> Column:
        return F.lit(max_edits) if max_edits is not None else F.least(F.col(length) / 20, F.sqrt(length) / 2)

    index = stage(_keys(docs, max_edits, probing=False), "line-segments")
    segments = index.rows
    firsts = stage(segments.groupBy("key").agg(F.count("*").alias("lines"), F.min(F.struct("place", "length", "letters")).alias("first")).filter("lines > 1"),
                   "first-lines").rows.select("key", F.col("first.place").alias("earlier"), F.col("first.length").alias("first_length"),
                                      F.col("first.letters").alias("first_letters"))
    most = F.least(reach("length"), reach("first_length"))
    meeting = (segments.join(firsts, "key").filter(F.col("place") != F.col("earlier"))
               .filter((F.abs(F.col("length") - F.col("first_length")) <= most) & (letters_apart(F.col("letters"), F.col("first_letters")) <= 2 * most)))
    settled = _near(docs, meeting.select("earlier", F.col("place").alias("later")), max_edits)

    known = settled.select(F.struct("doc_id", "number").alias("place"), F.lit(True).alias("settled"))
    # Most substrings are no line's segment, and most segments only one line's.
    probes = may_be_among(_keys(docs, max_edits, probing=True), "key", segments, "likely").union(may_be_among(segments, "key", firsts, "likely"))
    probing = stage(probes.filter("likely").drop("likely"), "line-probes")
    a = may_be_among(segments, "key", probing.rows, "likely").filter("likely").join(known, "place", "left").withColumn("settled", F.col("settled").isNotNull())
    a = a.withColumn("meets_settled", F.explode(F.when(F.col("settled"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))))).alias("a")
    b = probing.rows.join(known, "place", "left").withColumn("settled", F.col("settled").isNotNull()).alias("b")
    more = F.col("b.length") - F.col("a.length")
    a_first = F.col("a.place") < F.col("b.place")
    open_later = F.when(a_first, ~F.col("b.settled")).otherwise(~F.col("a.settled"))
    within = (more <= reach("a.length")) & ((more > 0) | (more == 0) & a_first) & open_later
    within &= letters_apart(F.col("a.letters"), F.col("b.letters")) <= 2 * reach("a.length")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.meets_settled") == F.col("b.settled")) & within).select(
        F.least("a.place", "b.place").alias("earlier"), F.greatest("a.place", "b.place").alias("later"))
    near = settled.union(_near(docs, pairs, max_edits))
    index.drop()
    probing.drop()
    return near


def remove_repeated_lines(docs: DataFrame, max_edits: int | None = None) -> DataFrame:
    """Remove every line that is equal to an earlier line, or within
    ``max_edits`` edits of one (by default ``allowed_edits`` of the shorter).

    Earlier means a smaller doc_id, or before in the same document; of equal
    lines the first counts.  Lines are judged on the texts as given.  Of lines
    of fewer than 24 characters only exact repeats go, and blank ones and single
    words stay.  ``docs`` needs ``doc_id`` (bigint,
    unique) and ``text``.  Returns all columns of ``docs`` with the new text,
    and adds ``n_lines`` and ``n_removed``; null texts stay null with no lines.
    """
    if max_edits is not None and not 0 <= max_edits < LEAST_CHARS:
        raise ValueError(f"max_edits must be from 0 to {LEAST_CHARS - 1}, as more could replace a whole line")

    def beside(gone: DataFrame) -> DataFrame:
        by_doc = gone.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("number").alias("_gone"))
        return docs.join(by_doc, F.col("doc_id") == F.col("_doc"), "left")

    exact = stage(exact_repeats(docs), "equal-lines").rows
    # Read several times, so the texts are joined with their repeats once.
    left = stage(beside(exact).select("doc_id", "text", "_gone"), "lines-left")
    near = near_repeats(left.rows, max_edits)
    left.drop()
    parts = F.split("text", "\n")
    kept = F.array_join(F.filter(parts, lambda line, number: ~F.array_contains("_gone", number)), "\n")
    return beside(exact.union(near)).withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(parts)), "n_removed": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")),
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)}).drop("_gone", "_doc")


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
