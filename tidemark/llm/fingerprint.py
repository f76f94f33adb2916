"""Document fingerprints that show how much of one text another contains.

A fingerprint keeps the hash of every five-word shingle that lies below a fixed
threshold, so texts of very unequal length keep the same hashes of what they
share.  The fingerprint of several texts together follows from theirs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
HASH_BITS = 32
# Hashes below this value are kept: half of them.
THRESHOLD = 1 << (HASH_BITS - 1)
# Smaller fingerprints estimate too roughly; their texts are compared whole.
LEAST_HASHES = 64
BLANKS = r"[\x20\x09-\x0D]+"
# Documents that stand in one bucket, about.
BUCKET_DOCUMENTS = 2_000
MOST_BUCKETS = 4_000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shingles(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The hashes of all shingles of a text, ascending and without repeats.

    Words are what ASCII white space separates.  A text with fewer words than
    a shingle is one shingle; null, empty and blank texts have none (an empty
    array).
    """
    def hashed(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle_words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.shiftrightunsigned(
            F.xxhash64(*[F.get(words, k + step) for step in range(shingle_words)]), 64 - HASH_BITS))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda word: word != "")
    return bind(words, lambda found: F.when(F.size(found) > 0, F.array_sort(F.array_distinct(hashed(found)))).otherwise(F.array().cast("array<bigint>")))


def kept(hashes: Column) -> Column:
    """The fingerprint of a text with these shingle hashes: those below the
    threshold, or all of them where none is, as in some very short texts."""
    low = F.filter(hashes, lambda value: value < THRESHOLD)
    return bind(low, lambda found: F.when(F.size(found) > 0, found).otherwise(hashes))


def sketch(text: Column) -> Column:
    """The fingerprint of a text; see ``shingles`` for odd texts."""
    return bind(shingles(text), kept)


def written(hashes: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda value: F.lower(F.lpad(F.hex(value), HASH_BITS // 4, "0"))), "")


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together, from theirs."""
    return bind(F.array_sort(F.array_union(a, b)), kept)


def contained(a: Column, b: Column) -> Column:
    """How much of the smaller set of hashes the other contains, from 0 to 1.
    Two empty sets are alike (1); one is unlike any other set (0)."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """How much of the smaller text the other contains, from the ``shingles``
    of both: estimated from their fingerprints, or exact where one of these
    holds fewer than 64 hashes."""
    def from_kept(both: Column) -> Column:
        return F.when(F.least(F.size(both["a"]), F.size(both["b"])) >= LEAST_HASHES, contained(both["a"], both["b"])).otherwise(contained(a, b))

    return bind(F.struct(kept(a).alias("a"), kept(b).alias("b")), from_kept)


def beside_next(docs: DataFrame) -> DataFrame:
    """Each document (``doc_id``, ``text``) with the ``next_text`` by doc_id;
    the first follows the last.

    Buckets are ranges of doc_id with about as many documents each.  The first
    document of a bucket also stands at the end of the one before it.
    """
    count = docs.count()
    if not count:
        return docs.withColumn("next_text", F.col("text"))
    buckets = min(MOST_BUCKETS, count // BUCKET_DOCUMENTS + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [k / buckets for k in range(1, buckets)] or [0.5])).first()[0] if buckets > 1 else []
    bucket = F.size(F.filter(F.array(*[F.lit(cut) for cut in cuts]).cast("array<bigint>"), lambda cut: cut < F.col("doc_id")))
    dealt = docs.withColumn("bucket", bucket)
    starts = dealt.groupBy("bucket").agg(F.min("doc_id").alias("first")).orderBy("bucket").collect()
    before = {start.first: starts[k - 1].bucket for k, start in enumerate(starts)}
    ends = F.create_map(*[F.lit(value) for pair in before.items() for value in pair])
    extra = dealt.filter(F.col("doc_id").isin(list(before))).withColumn("bucket", ends[F.col("doc_id")]).withColumn("extra", F.lit(True))
    order = Window.partitionBy("bucket").orderBy("extra", "doc_id")
    return (dealt.withColumn("extra", F.lit(False)).union(extra)
            .withColumn("next_text", F.lead("text").over(order)).filter(~F.col("extra")).drop("extra", "bucket"))


def compared(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and the likeness of ``text`` to
    ``edited`` and to ``next_text``.  Other columns stay, but for the texts."""
    hashed = texts.select("*", shingles(F.col("text")).alias("own"), shingles(F.col("edited")).alias("changed"), shingles(F.col("next_text")).alias("following"))
    return hashed.withColumns({
        "fingerprint": written(kept(F.col("own"))), "edited_fingerprint": written(kept(F.col("changed"))),
        "near_edited": likeness(F.col("own"), F.col("changed")), "near_next": likeness(F.col("own"), F.col("following")),
    }).drop("own", "changed", "following", "text", "edited", "next_text")
