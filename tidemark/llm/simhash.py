"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint in which similar texts differ in few
bits.  Fingerprints that differ in at most ``max_bits`` bits are found by
multi-index hashing: cut the fingerprint into segments; two close fingerprints
agree, up to a few bits, in at least one segment, so looking up the small
Hamming ball around each segment value in a table of segment values finds
every close pair.  Each match is then checked over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import component_roots
from tidemark.session import map_texts, stage

BITS = 64
SEED = 42
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# From this many distinct fingerprints on, two long segments are used in
# place of three, so that tables of segment values stay sparse.
MANY_FINGERPRINTS = 1 << 25


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as an unsigned number.

    A-Z are lower-cased and words are what white space in ASCII separates.
    A text with fewer words than a shingle counts as one shingle; a text
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())]
    set_in = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 4096):
        block = np.array(hashes[first:first + 4096], ">u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(block, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_in * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint): the SimHash of every whole text, as the signed
    bigint with the same bits."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), hashed, "doc_id bigint, fingerprint bigint")


def segment_balls(max_bits: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """(shift, width, masks) per segment.

    The masks are what a segment value is combined with to reach every value
    in its ball.  The radii add up to ``max_bits - segments + 1``: if each
    segment differed in more bits than its radius, the whole would differ in
    more than ``max_bits``.
    """
    spare, out = max_bits - segments + 1, []
    for k in range(segments):
        low, high = BITS * k // segments, BITS * (k + 1) // segments
        radius = (spare + segments - 1 - k) // segments
        masks = [sum(1 << bit for bit in flipped) for r in range(radius + 1) for flipped in combinations(range(high - low), r)]
        out.append((low, high - low, masks))
    return out


def _segment_value(shift: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1))


def ball_probes(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """(other, whole, flipped, segment, value): the values to look up for each
    fingerprint ``whole``.

    Of two segment values that differ, either can be reached from the other.  So
    a value is only flipped where the lowest bit to flip is not set, which holds
    for exactly one of the two.
    """
    balls = [prints.select(
        F.col("id").alias("other"), F.col("fingerprint").alias("whole"), F.lit(k).alias("segment"), _segment_value(shift, width).alias("center"),
        F.explode(F.array(*[F.lit(mask).cast("bigint") for mask in masks])).alias("mask"),
    ) for k, (shift, width, masks) in enumerate(segment_balls(max_bits, segments))]
    return (reduce(DataFrame.union, balls).filter("(center & mask & -mask) = 0")
            .select("other", "whole", (F.col("mask") != 0).alias("flipped"), "segment", F.col("center").bitwiseXOR(F.col("mask")).alias("value")))


def close_fingerprints(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints that differ in at
    most ``max_bits`` bits; ``prints`` has (id, fingerprint)."""
    values = [_segment_value(shift, width) for shift, width, _ in segment_balls(max_bits, segments)]
    table = prints.select("id", "fingerprint", F.posexplode(F.array(*values)).alias("segment", "value"))
    probes = ball_probes(prints, max_bits, segments)
    # Equal segment values find each other both ways.
    near = (F.col("flipped") | (F.col("id") < F.col("other"))) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("whole"))) <= max_bits)
    return (table.join(probes, (table["segment"] == probes["segment"]) & (table["value"] == probes["value"]) & near)
            .select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    ``docs`` needs ``doc_id`` (bigint, unique) and ``text``; other columns are
    ignored.  Returns (doc_id, fingerprint, component_id) with one row per
    document: the fingerprint as 16 hexadecimal digits, and the smallest
    doc_id of the group.  Null, empty and blank texts have fingerprint 0 and
    link like any other; an empty table gives an empty result.

    Equal fingerprints are linked through their smallest document before any
    search, so thousands of copies cost one fingerprint.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stage(prints.rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    segments = 2 if distinct.rows.count() >= MANY_FINGERPRINTS else 3
    roots = component_roots(close_fingerprints(distinct.rows, max_bits, max(1, min(segments, max_bits + 1))))
    groups = (distinct.rows.join(roots.rows, distinct.rows["id"] == roots.rows["a"], "left")
              .select(F.col("fingerprint"), F.coalesce("b", "id").alias("component_id")))
    return (prints.rows.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, up to four
    differing bits."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
