"""Near-duplicate embeddings: spherical k-means cells, then blocked cosines.

Vectors are assigned to the nearest of a bounded number of directions, and
cosines are computed only within a cell.  A vector close to the border of
another cell also stands there as a guest, since its duplicates may lie across
it.  Around each direction lies a *core* so narrow that any two vectors in it
are duplicates; they are linked without products, so a cell in which a third
of all vectors are copies stays cheap.  All other pairs of a cell are compared
in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import component_roots, spanning_stars
from tidemark.session import stage

# The directions are fitted on at most this many vectors.
SAMPLE = 20_000
MOST_CELLS = 1_024
CELL_VECTORS = 1_024
ROUNDS = 8
# Directions closer than this are one: a dense group must not be cut apart.
SAME_DIRECTION = 0.8
# How far beyond a border (as a distance between unit vectors) a vector is
# still a guest.  Duplicates differ in a random direction, so a border rarely
# parts them by more than a fraction of their distance.
REACH = 0.14
# Vectors of a cell are compared in blocks of this many, or of as many as fit in
# BLOCK_BYTES: the larger the blocks, the fewer copies are shuffled.
BLOCK = 1_024
BLOCK_BYTES = 4 << 20
# Cosines that are held at once.
COSINES = 1 << 20


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Each row divided by its length; scaled first, so that no square overflows."""
    scaled = vectors / np.maximum(vectors.max(1), -vectors.min(1))[:, None]
    scaled /= np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
    return scaled


def unit_vectors(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(positions, unit vectors in double precision) of the usable vectors:
    not null, not zero, all components finite, and ``width`` long."""
    rows, found = [], []
    for row, vector in enumerate(column):
        values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid else np.empty(0)
        if len(values) and len(values) == (width or len(values)) and np.isfinite(values).all():
            size = np.abs(values).max()
            if size > 0:
                rows.append(row)
                found.append(values)
    return np.array(rows, np.int64), unit_rows(np.array(found).reshape(len(rows), -1)) if rows else np.empty((0, 0))


def fit_directions(vectors: np.ndarray, cells: int, seed: int = 5) -> np.ndarray:
    """Spherical k-means, after which directions that nearly agree are merged."""
    rng = np.random.default_rng(seed)
    centers = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(ROUNDS):
        own = (vectors @ centers.T).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, vectors)
        norms = np.linalg.norm(sums, axis=1)
        centers = np.where(norms[:, None] > 0, sums / np.maximum(norms, 1e-300)[:, None], centers)
    counts = np.bincount(own, minlength=len(centers))
    merged: list[np.ndarray] = []
    left = np.argsort(-counts, kind="stable")
    while len(left):
        near = centers[left] @ centers[left[0]] >= SAME_DIRECTION
        total = (centers[left[near]] * np.maximum(counts[left[near]], 1)[:, None]).sum(0)
        merged.append(total / np.linalg.norm(total))
        left = left[~near]
    return np.array(merged)


def _assign(vectors: DataFrame, centers: np.ndarray, least: float) -> DataFrame:
    """(vec_id, vector, places): each usable vector with its own cell and, as a
    guest, those whose border is near."""
    apart = np.sqrt(np.maximum(2 - 2 * centers @ centers.T, 1e-12))
    narrow = np.cos(np.arccos(least) / 2) + 1e-9

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                part = batch.slice(low, 1024)
                rows, units = unit_vectors(part["embedding"], centers.shape[1])
                if not len(rows):
                    continue
                cosines = units @ centers.T
                own = cosines.argmax(1)
                beyond = (cosines[np.arange(len(rows)), own][:, None] - cosines) / apart[own]
                beyond[np.arange(len(rows)), own] = 0
                at, cell = np.nonzero(beyond <= REACH)
                places = pa.StructArray.from_arrays(
                    [pa.array(cell.astype(np.int32)), pa.array(cell == own[at]), pa.array(cosines[at, cell] >= narrow)], ["cell", "home", "core"])
                starts = pa.array(np.searchsorted(at, np.arange(len(rows) + 1)).astype(np.int32))
                usable = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([usable["vec_id"], usable["embedding"], pa.ListArray.from_arrays(starts, places)], ["vec_id", "vector", "places"])

    given = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"vec_id bigint, vector {given}, places array<struct<cell: int, home: boolean, core: boolean>>")


def _compare(rows: pa.Table, least: float) -> pa.Table:
    """Links between one block of a cell's loose vectors (``asks``) and one
    block of its members: counts (b = a) and spanning links (links = 0)."""
    def units(table: pa.Table) -> np.ndarray:
        return unit_rows(pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1).astype(np.float64))

    asks, members = rows.filter(rows["asks"]), rows.filter(pc.invert(rows["asks"]))
    a, b = asks["vec_id"].to_numpy(), members["vec_id"].to_numpy()
    to_ask, to_member, stars = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64), [(a[:0], a[:0])]
    asking = units(asks) if len(a) and len(b) else None
    step = max(1, COSINES // max(len(a), BLOCK))
    for low in range(0, len(b) if len(a) else 0, step):
        ask, member = np.nonzero(asking @ units(members.slice(low, step)).T >= least)
        member += low
        other = a[ask] != b[member]
        ask, member = ask[other], member[other]
        to_ask += np.bincount(ask, minlength=len(a))
        to_member += np.bincount(member, minlength=len(b))
        stars.append(spanning_stars(a[ask], b[member]))
    to_ask *= asks["home"].to_numpy()
    to_member *= pc.and_(members["home"], members["core"]).to_numpy()
    child, root = spanning_stars(*map(np.concatenate, zip(*stars)))
    counted, asked = to_ask > 0, to_member > 0
    return pa.table({"a": np.concatenate([a[counted], b[asked], child]), "b": np.concatenate([a[counted], b[asked], root]),
                     "links": np.concatenate([to_ask[counted], to_member[asked], np.zeros(len(child), np.int64)])})


def link_embeddings(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Group vectors whose cosine is at least ``least``.

    ``vectors`` needs ``vec_id`` (bigint, unique) and ``embedding`` (an array
    of numbers); other columns are ignored.  Returns one row per vector:
    (vec_id, n_links, component_id, kept), where ``n_links`` counts the other
    vectors it is linked to directly, ``component_id`` is the smallest vec_id
    it is linked to over any number of steps, and ``kept`` marks that one.
    Vectors that are null, empty or zero, hold null or non-finite components,
    or differ in length from the first usable one link with nothing.
    """
    # Single precision stays as it is: half the bytes where vectors are shuffled.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    given = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast(kind))
    count = given.count()
    usable = given.filter("embedding is not null and exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and abs(x) < double('inf'))")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return given.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    units = unit_vectors(sample, len(sample[0]))[1]
    centers = fit_directions(units, min(MOST_CELLS, count // CELL_VECTORS + 1))

    # Vectors are stored once and copied to their cells only where they are compared.
    stored = stage(_assign(given, centers, least), "cells").rows
    placed = stored.select("vec_id", "vector", F.inline("places"))
    sizes = placed.groupBy("cell").agg(F.count_if(~F.col("core")).alias("loose"), F.count_if(~F.col("core") & F.col("home")).alias("own"),
                                       F.count("*").alias("all"),
                                       F.count_if("core").alias("close"), F.min(F.when(F.col("core"), F.col("vec_id"))).alias("first"))
    sizes = stage(sizes.withColumn("asking", F.when(F.col("close") > 0, F.col("loose")).otherwise(F.col("own"))), "cell-sizes").rows
    core = placed.filter("core").join(sizes, "cell").select(
        F.col("vec_id").alias("a"), F.col("first").alias("b"), F.when(F.col("home"), F.col("close") - 1).otherwise(0).alias("links"))

    # A block of askers meets a block of members in one group of rows.  A
    # vector asks in its own cell; as a guest it asks only where a core is,
    # whose vectors do not ask themselves.
    block = max(BLOCK, BLOCK_BYTES // (8 * centers.shape[1]))
    ask_blocks, member_blocks = (F.floor(F.col(size) / block).cast("int") + 1 for size in ("asking", "all"))
    spot = F.xxhash64("vec_id", F.lit(3))
    dealt = placed.join(sizes.filter("asking > 0"), "cell")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = ["cell", "ask", "member", "asks", "home", "core", "vec_id", "vector"]
    askers = (dealt.filter("not core and (home or close > 0)").withColumn("ask", F.pmod(spot, ask_blocks).cast("int")).withColumn("member", every(member_blocks))
              .withColumn("asks", F.lit(True)).select(*columns))
    members = (dealt.withColumn("member", F.pmod(spot, member_blocks).cast("int")).withColumn("ask", every(ask_blocks))
               .withColumn("asks", F.lit(False)).select(*columns))
    compared = askers.union(members).groupBy("cell", "ask", "member").applyInArrow(
        lambda rows: _compare(rows, least), "a bigint, b bigint, links bigint")

    links = stage(core.union(compared), "vector-links").rows
    counts = links.groupBy("a").agg(F.sum("links").alias("n_links"))
    roots = component_roots(links).rows
    component = F.coalesce("b", "vec_id")
    return (given.select("vec_id").join(counts, F.col("vec_id") == counts["a"], "left").drop("a")
            .join(roots, F.col("vec_id") == roots["a"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all embeddings with a cosine of 0.95 or more."""
    return link_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
