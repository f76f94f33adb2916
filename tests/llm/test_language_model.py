"""Scores of texts by the log-bilinear model."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import language_model
from tidemark.llm.language_model import fit, score, tokens, train

SCHEMA = "doc_id bigint, text string, n_tokens string"


def sentences(rng: random.Random, n: int) -> list[str]:
    """Two made-up languages: what follows a word depends on its language."""
    kinds = [[f"{letter}{k}{letter}" for k in range(40)] for letter in "xy"]
    return [" ".join(rng.choices(rng.choice(kinds), k=rng.randint(1, 30))) for _ in range(n)]


def test_word_frequencies_match_a_plain_count(spark, monkeypatch):
    # So few held words that most meet their counts in the join.
    monkeypatch.setattr(language_model, "WORDS_HELD", 5)
    monkeypatch.setattr(language_model, "OWN_CLASS", 3)
    rng = random.Random(5)
    learned = [*sentences(rng, 60), None, "", "A a\tÄ b ", "x1x"]
    scored = [*sentences(rng, 20), None, "", " \n", "never seen", "X1X x1x", "ä Ä", "x1x " * 20_000]
    model = fit(spark.createDataFrame([(k, text, "") for k, text in enumerate(learned)], SCHEMA))
    counts = Counter(word for text in learned for word in tokens(text))
    total = sum(counts.values())
    assert (model.tokens, model.distinct) == (total, len(counts))
    got = {row.doc_id: row for row in score(spark.createDataFrame([(k, text, "") for k, text in enumerate(scored)], SCHEMA), model).collect()}
    assert len(got) == len(scored)
    for k, text in enumerate(scored):
        words = tokens(text)
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in words)
        assert (got[k].n_tokens, got[k].n_known) == (len(words), sum(counts[word] > 0 for word in words))
        assert got[k].base_score == pytest.approx(base)
        assert got[k].score < 0


def test_context_makes_unseen_texts_likelier(spark):
    rng = random.Random(6)
    model = fit(spark.createDataFrame([(k, text, "") for k, text in enumerate(sentences(rng, 600))], SCHEMA))
    rows = score(spark.createDataFrame([(k, text, "") for k, text in enumerate(sentences(rng, 100))], SCHEMA), model).collect()
    gain = sum(row.score - row.base_score for row in rows) / sum(row.n_tokens for row in rows)
    # At most a bit a word: which of the two languages comes next.
    assert gain > 0.7 * math.log10(2)


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    model = fit(spark.createDataFrame([(0, "a b a c", ""), (1, "b a", ""), (2, "c", "")], SCHEMA))
    nexts = ["", " a", " b", " c"]
    rows = score(spark.createDataFrame([(k, "a b" + text, "") for k, text in enumerate(nexts)], SCHEMA), model).collect()
    likely = {row.doc_id: 10**row.score for row in rows}
    # Each longer text also pays for its end, so the sum stays below that of the pair alone.
    assert 0 < sum(likely.values()) < 1


def test_training_recovers_known_probabilities():
    rng = np.random.default_rng(7)
    size = 6
    truth = rng.dirichlet(np.ones(size), size)
    # What follows depends on the last class alone.
    counts = np.tile(truth * 10_000, (size, 1)).astype(np.float32)
    made = np.exp(train(counts).log_probabilities())
    assert made.sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert np.abs(made - np.tile(truth, (size, 1))).max() < 0.05


def test_nothing_to_learn_from(spark):
    model = fit(spark.createDataFrame([], SCHEMA))
    rows = score(spark.createDataFrame([(1, "a b", ""), (None, None, None), (None, None, None)], SCHEMA), model).collect()
    assert sorted(row.n_tokens for row in rows) == [1, 1, 3]
    assert all(row.n_known == 0 and row.base_score == pytest.approx(0) for row in rows)
    assert score(spark.createDataFrame([], SCHEMA), model).count() == 0
