"""Vectors are stored once and compared in blocks, whatever their number type."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import embedding_dedup


def made_up(count, width, seed=4):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, width))
    vectors[count // 2:] = vectors[:count - count // 2] + 0.2 * rng.normal(size=(count - count // 2, width))
    return vectors.astype(np.float32)


def test_vectors_near_borders_are_stored_once(spark):
    vectors = made_up(300, 32)
    frame = spark.createDataFrame([(k, vector.tolist()) for k, vector in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    centers = embedding_dedup.fit_directions(embedding_dedup.unit_rows(vectors.astype(float)), 12)
    stored = embedding_dedup._assign(frame, centers, 0.95)
    assert stored.count() == len(vectors)
    places = stored.select("vec_id", F.inline("places")).groupBy("vec_id").agg(F.count_if("home").alias("homes"), F.count("*").alias("cells"))
    assert {row.homes for row in places.collect()} == {1} and places.agg(F.max("cells")).first()[0] > 1


@pytest.mark.parametrize("kind", ["float", "double"])
def test_links_across_small_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    monkeypatch.setattr(embedding_dedup, "BLOCK_BYTES", 0)
    vectors = made_up(400, 32)
    # Rows without a usable vector, and an id that comes twice.
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [1.0]]
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)] + [(1000 + k, vector) for k, vector in enumerate(odd)]
    rows.append((0, vectors[0].tolist()))
    got = embedding_dedup.link_embeddings(spark.createDataFrame(rows, f"vec_id bigint, embedding array<{kind}>")).collect()
    units = embedding_dedup.unit_rows(vectors.astype(float))
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    want = near.sum(1)
    # Both rows of id 0 count for its partner, and the partner counts for each.
    want[near[0]] += 1
    want[0] *= 2
    found = {row.vec_id: row.n_links for row in got}
    assert len(got) == len(rows) and want.sum() > 100
    assert [found[k] for k in range(len(vectors))] == want.tolist()
    assert all(found[1000 + k] == 0 for k in range(len(odd)))
