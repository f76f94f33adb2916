"""SimHash fingerprints and groups against a plain computation."""

import random

import numpy as np
import xxhash

from tidemark.llm.components import component_roots
from tidemark.llm.simhash import ball_probes, close_fingerprints, near_duplicate_groups, segment_balls, simhash


def plain_components(nodes, links):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {node: find(node) for node in nodes}


def test_fingerprint_counts_repeated_shingles():
    text = "A b\tc D e a b c d A b c d"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42) for k in range(len(words) - 3)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash(text, 4) == want
    assert simhash("Two words", 4) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash(None, 4) == simhash("", 4) == simhash(" \n", 4) == 0


def test_close_fingerprints_finds_every_pair(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for base in list(prints):
        near = base
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            near ^= 1 << bit
        prints.add(near)
    prints = sorted(prints)
    rows = [(k, int(np.uint64(value).astype(np.int64))) for k, value in enumerate(prints)]
    want = {(b, a) for b in range(len(prints)) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= 4}
    for segments in (2, 3, 5):
        got = close_fingerprints(spark.createDataFrame(rows, "id bigint, fingerprint bigint"), 4, segments).collect()
        assert {(row.a, row.b) for row in got} == want


def test_balls_are_no_larger_than_needed():
    # Segments of 21, 21 and 22 bits with radii 1, 1 and 0.
    assert [len(masks) for _, _, masks in segment_balls(4, 3)] == [22, 22, 1]


def test_a_flipped_bit_is_looked_up_from_one_side(spark):
    rows = [(1, 0), (2, -1), (3, 1), (4, 0b1010)]
    prints = spark.createDataFrame(rows, "id bigint, fingerprint bigint")
    # One value a segment as it is, and one for every bit that is not set in the first two.
    assert {row.other: row["count"] for row in ball_probes(prints, 4, 3).groupBy("other").count().collect()} == {1: 45, 2: 3, 3: 44, 4: 43}
    # A pair is found once for each segment in which it is close enough.
    assert sorted(map(tuple, close_fingerprints(prints, 4, 3).collect())) == [(3, 1)] * 3 + [(4, 1)] * 2 + [(4, 3)] * 2


def test_groups_match_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", "  ", "alone here"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(120)]
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(base).upper())
    rows = [(3 * k, text, "clash") for k, text in enumerate(texts)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string, id string").repartition(6)).collect()
    prints = {doc_id: simhash(text, 4) for doc_id, text, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {row.doc_id: row.component_id for row in got} == plain_components(prints, links)
    assert {row.doc_id: row.fingerprint for row in got} == {doc_id: f"{value:016x}" for doc_id, value in prints.items()}
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_long_chains_and_random_links(spark):
    rng = random.Random(2)
    links = [(k, k + 1) for k in range(0, 150)] + [(rng.randint(200, 500), rng.randint(200, 500)) for _ in range(150)]
    rng.shuffle(links)
    nodes = sorted({node for link in links for node in link})
    frame = spark.createDataFrame(links + [(None, 3), (9, 9)], "a bigint, b bigint").repartition(16)
    got = {row.a: row.b for row in component_roots(frame).rows.collect()}
    assert got == {node: root for node, root in plain_components(nodes, links).items() if node != root}
