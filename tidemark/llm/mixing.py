"""Mixes document sources to target weights, in shards that each hold the mix.

Every source gives an exact number of blocks (documents, some twice).  A
splitting tree deals them out: at each node the blocks of all sources are
divided between two halves of the shards as if drawn from one urn, which is a
multivariate hypergeometric draw.  Each source's documents stand in a keyed
random order, and a shard takes the next blocks of it for its quota, so shards
are disjoint.  Within a shard, a second keyed order mixes the sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.repeats import may_be_among
from tidemark.session import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SHARDS = 64
SEED = 17
# Documents that share one step of a source's order, about.
STEP_DOCUMENTS = 20_000
# Largest population that NumPy draws hypergeometric numbers from.
EXACT_DRAWS = 10**9


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES) -> DataFrame:
    """How many words each source gives.

    ``sizes`` has (source, source_size), one row per source.  Sources in the
    order of their names, null last, take the weights in turn.  Together they
    give ``share`` times all words, in proportion to their weights; a source
    gives at most ``most_copies`` times its own words and the excess goes to
    the others by weight.  Adds columns ``place`` and ``target``.

    In order of limit per weight, the sources that reach their limit come
    first; the rest give the same amount per weight, ``level``.
    """
    placed = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    turn = F.array(*[F.lit(float(weight)) for weight in weights])
    weighed = (placed.withColumn("weight", F.element_at(turn, (F.col("place") % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * float(most_copies)))
    ascending = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    others = weighed.select(
        "*", (F.sum("source_size").over(Window.partitionBy()) * share).alias("all"),
        F.coalesce(F.sum("limit").over(ascending.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("full"),
        F.sum("weight").over(ascending.rowsBetween(0, Window.unboundedFollowing)).alias("open"))
    level = (F.col("all") - F.col("full")) / F.col("open")
    level = F.max(F.when(level <= F.col("limit") / F.col("weight"), level)).over(Window.partitionBy())
    return others.select("source", "source_size", "place",
                         F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit"))).alias("target"))


def split_quotas(quotas: Sequence[int], shards: int, seed: int = SEED) -> list[list[int]]:
    """Deal out ``quotas[i]`` blocks of each source i over the shards, by
    halving: one list of block counts per shard.  Shards differ in size by at
    most one block per level, and every source's counts add up exactly."""
    rng = np.random.default_rng(seed)

    def split(counts: list[int], parts: int) -> list[list[int]]:
        if parts == 1:
            return [counts]
        left_parts, rest = parts // 2, sum(counts)
        slots, left = rest * left_parts // parts, []
        for count in counts:
            rest -= count
            if slots == 0 or count == 0:
                drawn = 0
            elif rest + count < EXACT_DRAWS:
                drawn = int(rng.hypergeometric(count, rest, slots))
            else:
                whole = rest + count
                spread = (slots / whole * count * (rest / whole) * ((whole - slots) / (whole - 1))) ** 0.5
                drawn = min(count, slots, max(0, slots - rest, round(slots / whole * count + spread * rng.standard_normal())))
            left.append(drawn)
            slots -= drawn
        right = [count - drawn for count, drawn in zip(counts, left)]
        return split(left, left_parts) + split(right, parts - left_parts)

    return split(list(quotas), shards)


def _turn(steps: int, seed: int) -> tuple[Column, Column]:
    """A document's step in its source's random order, and its turn there."""
    turn = F.xxhash64("doc_id", F.lit(seed))
    return F.pmod(F.shiftrightunsigned(turn, 20), F.lit(steps)), turn


def _in_order(sized: DataFrame, steps: int, seed: int) -> DataFrame:
    """Each non-empty document's place in its source's random order: words
    (``before``) and documents (``rank``) ahead of it.  The order is cut into
    steps by hash; only the sums per step are added up source by source."""
    step, turn = _turn(steps, seed)
    hashed = sized.filter("size > 0").withColumns({"step": step, "turn": turn})
    ahead = Window.partitionBy("place").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    totals = (hashed.groupBy("place", "step").agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
              .select("place", "step", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("words_ahead"),
                      F.coalesce(F.sum("documents").over(ahead), F.lit(0)).alias("documents_ahead")))
    within = Window.partitionBy("place", "step").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (hashed.withColumn("words", F.sum("size").over(within)).withColumn("number", F.count("*").over(within))
            .join(totals, ["place", "step"])
            .select("doc_id", "place", "size", (F.col("words_ahead") + F.col("words") - F.col("size")).alias("before"),
                    (F.col("documents_ahead") + F.col("number") - 1).alias("rank")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES,
                shards: int = SHARDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Draw documents so that each source gives its target of words.

    ``docs`` needs ``doc_id`` (unique), ``source`` and ``text``; other columns
    are ignored.  Words are what ASCII white space separates.  Null, empty and
    blank texts have size 0 and are never drawn; documents without a source
    form one source of their own.  Equal input and seed give equal draws.

    Returns two tables.  *Sizes* has every document: (doc_id, size, place,
    source_size, target).  *Draws* has (doc_id, copy, words, shard, turn): one
    row for each time a document is drawn, the words it gives from its start
    (all but for the last document of a source, which is cut to meet the
    target), its shard, and its order within the shard.

    The counts per source and shard are planned on the driver; they are as
    many numbers as there are sources times ``shards``.
    """
    plan = _planned(docs, weights, share, most_copies, shards, seed)
    return plan.sized, plan.draws.drop("place")


class _Plan(NamedTuple):
    """The tables of ``mix_sources``, draws with the ``place`` of their source,
    all sources, and the steps of their orders."""

    sized: DataFrame
    draws: DataFrame
    sources: DataFrame
    steps: int


def _planned(docs: DataFrame, weights: Sequence[int], share: float, most_copies: int, shards: int, seed: int) -> _Plan:
    counted = stage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")),
                    "document-sizes").rows
    sources = stage(source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies), "targets").rows
    sized = counted.join(sources, counted["source"].eqNullSafe(sources["source"])).select("doc_id", "size", "place", "source_size", "target")
    steps = counted.count() // STEP_DOCUMENTS + 1
    order = _in_order(sized, steps, seed)
    # Going round the same order again gives the next copies.
    wanted = F.greatest(F.lit(0), F.least("size", F.round("target").cast("bigint") - F.col("copy") * F.col("source_size") - F.col("before")))
    drawn = (order.join(sources.drop("source"), "place")
             .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1)))).withColumn("words", wanted).filter("words > 0"))
    drawn = stage(drawn.select("doc_id", "copy", "words", "place", "rank"), "draws").rows
    counts = drawn.groupBy("place", "copy").count().orderBy("place", "copy").collect()
    quotas: dict[int, int] = {}
    first: list[tuple[int, int, int]] = []
    for row in counts:
        first.append((row["place"], row["copy"], quotas.get(row["place"], 0)))
        quotas[row["place"]] = quotas.get(row["place"], 0) + row["count"]
    ends = np.cumsum(np.array(split_quotas(list(quotas.values()), shards, seed), np.int64).reshape(shards, -1), axis=0)
    ends_of = {place: ends[:, k].tolist() for k, place in enumerate(quotas)}
    dealt = docs.sparkSession.createDataFrame([(*key, ends_of[key[0]]) for key in first],
                                              "place int, copy int, first bigint, ends array<bigint>")
    number = F.col("first") + F.col("rank")
    draws = drawn.join(F.broadcast(dealt), ["place", "copy"]).select(
        "doc_id", "copy", "words", F.size(F.filter("ends", lambda end: end <= number)).alias("shard"),
        F.xxhash64("doc_id", "copy", F.lit(seed + 1)).alias("turn"), "place")
    return _Plan(sized, draws, sources, steps)


def mixed_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES,
                    shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mix itself: the drawn documents with the columns of ``docs``, in
    shard order and shuffled within each shard.  A document drawn twice has
    two rows; one that is cut keeps its first words, joined by one space, and
    ``n_chars``, if there, is counted anew.

    A shard takes a stretch of each source's order.  The ends of all stretches
    are few enough to send to every task, so a document finds its shards where
    it is read, and texts are shuffled once only, into the order of the mix.
    """
    plan = _planned(docs, weights, share, most_copies, shards, seed)
    step, turn = _turn(plan.steps, seed)
    spot = F.struct(step.alias("step"), turn.alias("turn"), "doc_id")
    stretches = plan.draws.groupBy("place", "copy", "shard").agg(F.min(spot).alias("first"), F.max(spot).alias("last"), F.max_by("words", spot).alias("words"))
    of_source = (stretches.groupBy("place").agg(F.collect_list(F.struct("copy", "shard", "first", "last", "words")).alias("_stretches"))
                 .join(plan.sources.select("place", F.col("source").alias("_source")), "place").drop("place"))
    # Should an id come again, each of its rows is drawn as often as all of them.
    again = plan.draws.groupBy("doc_id", "copy").count().filter("count > 1").select("doc_id")
    parted = may_be_among(docs.filter("doc_id is not null"), "doc_id", again, "_again")
    joined = (parted.filter("_again").join(plan.draws.select("doc_id", F.col("words").alias("_words"), F.col("shard").alias("_shard"),
                                                             F.col("turn").alias("_turn")), "doc_id")
              .select(*docs.columns, "_words", "_shard", "_turn"))
    single = (parted.filter(~F.col("_again") & F.col("text").rlike(WORD)).withColumn("_spot", spot)
              .join(F.broadcast(of_source), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_drawn", F.explode(F.filter("_stretches", lambda part: F.col("_spot").between(part["first"], part["last"]))))
              # Only the last document of a stretch can be cut.
              .select(*docs.columns, F.when(F.col("_spot") == F.col("_drawn.last"), F.col("_drawn.words")).alias("_words"), F.col("_drawn.shard").alias("_shard"),
                      F.xxhash64("doc_id", "_drawn.copy", F.lit(seed + 1)).alias("_turn")))
    drawn = single.union(joined).repartitionByRange("_shard", "_turn").sortWithinPartitions("_shard", "_turn")
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"))
    cut = F.when(F.col("_words").isNotNull() & (F.regexp_count("text", F.lit(WORD)) > F.col("_words")),
                 F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), " "))
    drawn = drawn.withColumn("text", F.coalesce(cut, "text"))
    if "n_chars" in docs.columns:
        drawn = drawn.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return drawn.select(*docs.columns)


def mixture_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size
    and target: weights 5, 2 and 1 in turn, one and a half times all words."""
    sized, draws = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    taken = draws.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
