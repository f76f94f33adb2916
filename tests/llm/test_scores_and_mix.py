"""Quality scores, embedding groups, fingerprints, pseudonyms and mixing."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing, quality
from tidemark.llm.embedding_dedup import link_embeddings
from tidemark.llm.fingerprint import beside_next, compared, contained, likeness, merged, shingles, sketch
from tidemark.llm.pseudonyms import permuted, pseudonymize
from tidemark.session import materialize


def test_quality_is_learned_without_bad_examples(spark):
    rng = random.Random(1)

    def text(good):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
        return " ".join(words) + "." if good else " ".join(word + rng.choice(["***", "&&&", "!!"]) for word in words)

    good = {k: rng.random() < 0.8 for k in range(1500)}
    rows = [(k, text(fine)) for k, fine in good.items()] + [(2000, None), (2001, ""), (2002, "ab")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(fine)) for k, fine in good.items() if k % 3 == 0], "doc_id bigint, quality int")
    model = quality.fit_on(docs, labels)
    assert 0.65 < model.prior < 0.95
    scores = {row.doc_id: row for row in quality.with_scores(docs, model).withColumn("held_out", quality.held_out()).collect()}
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores.values())
    tested = [k for k in good if scores[k].held_out]
    assert np.mean([(scores[k].score >= quality.THRESHOLD) == good[k] for k in tested]) > 0.95
    assert quality.good_documents(docs, model).columns == docs.columns
    empty = quality.fit_on(docs.limit(0), labels)
    assert quality.with_scores(docs.limit(0), empty).count() == 0


def test_training_holds_scaled_features_once():
    rng = np.random.default_rng(5)
    good, mixed = (rng.random((count, quality.FEATURES), np.float32) for count in (400, 800))
    tracemalloc.start()
    quality.fit(good, mixed)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 1.75 * 1200 * quality.FEATURES * 8


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    dense = base[0] + 0.02 * rng.normal(size=(150, 16))
    loose = base[rng.integers(0, 40, 120)] + 0.25 * rng.normal(size=(120, 16)) * np.linalg.norm(base, axis=1).mean() / 16
    vectors = np.vstack([base, dense, dense[:5], loose])
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(k, vector.tolist(), "clash") for k, vector in enumerate(vectors)] + [(1000 + k, vector, None) for k, vector in enumerate(odd)]
    got = {row.vec_id: row for row in link_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cell string")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    assert [got[k].n_links for k in range(len(vectors))] == near.sum(1).tolist()
    label = np.arange(len(vectors))
    for _ in range(len(vectors)):
        label = np.minimum(label, np.where(near, label[None, :], len(label)).min(1))
    assert [got[k].component_id for k in range(len(vectors))] == label.tolist()
    assert all(got[1000 + k][1:] == (0, 1000 + k, True) for k in range(len(odd)))
    assert link_embeddings(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_fingerprints_estimate_containment(spark):
    rng = random.Random(3)
    words = [str(rng.random()) for _ in range(6000)]
    whole, part, other = " ".join(words[:4000]), " ".join(words[:1000]), " ".join(words[4000:])
    rows = [(whole, part, 1.0), (part + " " + other, part, 1.0), (whole, other, 0.0), (None, "", 1.0), ("", "word", 0.0), ("a  b\n", "a b", 1.0)]
    got = spark.createDataFrame(rows, "a string, b string, want double").select(
        "want", contained(sketch(F.col("a")), sketch(F.col("b"))).alias("got")).collect()
    assert all(abs(row.got - row.want) < 0.05 for row in got)
    both = spark.createDataFrame([(whole, other)], "a string, b string").select(
        merged(sketch(F.col("a")), sketch(F.col("b"))).alias("m"), sketch(F.concat_ws(" ", "a", "b")).alias("s")).first()
    assert len(set(both.m) ^ set(both.s)) <= 4


def test_short_texts_are_found_in_longer_ones(spark):
    words = [f"w{k}" for k in range(400)]
    rows = [(" ".join(words), " ".join(words[k:k + 5 + k % 10])) for k in range(0, 380, 5)]
    got = spark.createDataFrame(rows, "a string, b string").select(likeness(shingles(F.col("a")), shingles(F.col("b")))).collect()
    assert {row[0] for row in got} == {1.0}


def test_likeness_to_edited_and_next_text(spark):
    def near(a, b):
        a, b = ({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))} for words in (a.split(), b.split()))
        return len(a & b) / min(len(a), len(b)) if a and b else float(not a and not b)

    rng = random.Random(5)
    words = [f"w{k}" for k in range(500)]
    texts = ["", " ", "one"] + [" ".join(words[at:at + size]) for at, size in ((rng.randrange(300), rng.choice([3, 9, 30, 200])) for _ in range(60))]
    docs = spark.createDataFrame([(7 * k, text, "clash") for k, text in enumerate(texts)], "doc_id bigint, text string, own_words string").repartition(3)
    got = {row.doc_id: row for row in compared(beside_next(docs).withColumn("edited", F.expr("left(text, 90)"))).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        row = got[7 * k]
        for found, other in ((row.near_edited, text[:90]), (row.near_next, texts[(k + 1) % len(texts)])):
            # Fingerprints of long texts are a sample of their shingles.
            slack = 0.2 if min(len(text.split()), len(other.split())) > 64 else 1e-9
            assert abs(found - near(text, other)) <= slack
        assert (row.fingerprint == row.edited_fingerprint) or text != text[:90]
    assert compared(beside_next(docs.limit(0)).withColumn("edited", F.col("text"))).count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # Personal data made up for the test.
    texts = ["card 4111 1111 1111 1111 or 4111111111111111", "4111111111111112 is no card", "call +1 (017) 555-7713", "to jo.Doe55@mail.example",
             "from 97.51.17.173. not 300.1.1.1", "born 1987-02-28, not 1987-02-30", None, "", "plain 12 text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = [row for row in sorted(pseudonymize(docs, "key").collect())]
    assert [row.n_replaced for row in got] == [2, 0, 1, 1, 1, 1, 0, 0, 0]
    assert got[0].text[5:24].replace(" ", "") == got[0].text[28:] != "4111111111111111"
    assert [got[k].text for k in (1, 6, 7, 8)] == [texts[k] for k in (1, 6, 7, 8)]
    for old, row in zip(texts, got):
        if old and "." not in old and "-02-" not in old:
            assert [letter.isdigit() for letter in old] == [letter.isdigit() for letter in row.text]
    low, high = F.lit(10).cast("bigint"), F.lit(100).cast("bigint")
    assert {row[0] for row in spark.range(1000).select(permuted(F.col("id"), high, low, "key")).collect()} == set(range(1000))


def test_quotas_are_dealt_exactly():
    shares = mixing.split_quotas([1000, 10, 0, 333, 3 * 10**9], 7)
    assert np.sum(shares, axis=0).tolist() == [1000, 10, 0, 333, 3 * 10**9]
    sizes = np.sum(shares, axis=1)
    assert sizes.max() - sizes.min() <= 3 and min(map(min, shares)) >= 0


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice(["a", "b", "c", "é", None]), " ".join(["w"] * rng.randint(0, 60)), 1) for k in range(400)]
    rows += [(900, "solo", "one two three four five six seven", 1), (901, "void", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int").repartition(3)
    sized, draws = mixing.mix_sources(docs, shards=4)
    sizes = {row.doc_id: row for row in sized.collect()}
    taken: dict[int, int] = {}
    for row in draws.collect():
        assert 0 <= row.shard < 4
        taken[row.doc_id] = taken.get(row.doc_id, 0) + row.words
    targets, given = {}, {}
    for doc_id, source, text, _ in rows:
        assert sizes[doc_id].size == len((text or "").split())
        assert taken.get(doc_id, 0) <= 2 * sizes[doc_id].size
        targets[source] = sizes[doc_id].target
        given[source] = given.get(source, 0) + taken.get(doc_id, 0)
    assert all(abs(given[source] - targets[source]) <= 1 for source in targets)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in sizes.values()))
    mixed = mixing.mixed_documents(docs, shards=4)
    assert mixed.columns == docs.columns and sum(len(row.text.split()) for row in mixed.collect()) == sum(taken.values())
    assert mixing.mix_sources(docs.limit(0))[1].count() == 0


def shuffled_bytes(plan) -> int:
    """What the exchanges of a plan moved when it ran."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    moved = plan.metrics().apply("dataSize").value() if name == "Exchange" else 0
    return moved + sum(shuffled_bytes(plan.children().apply(k)) for k in range(plan.children().size()))


def test_mix_shuffles_each_drawn_text_once(spark):
    rows = [(k, f"s{k % 3}", f"{k} " + "word " * 4000) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with tables too large to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = mixing.mixed_documents(materialize(docs, "documents"))
        drawn = sum(len(row.text) for row in mixed.collect())
        assert drawn <= shuffled_bytes(mixed._jdf.queryExecution().executedPlan()) < 1.2 * drawn
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_with_one_id_are_drawn_as_often_as_all_of_them(spark):
    rows = [(k // 2 if k < 20 else k, "a", f"{k} and more words") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    _, draws = mixing.mix_sources(docs, shards=4)
    times = Counter(row.doc_id for row in draws.collect())
    got = Counter(row.doc_id for row in mixing.mixed_documents(docs, shards=4).collect())
    assert got == {doc_id: count * (2 if doc_id < 10 else 1) for doc_id, count in times.items()}
