"""Line removal against brute force, and piece encoding against the library."""

import os
import random
import time

import pytest

from tidemark.llm import pieces
from tidemark.llm.line_dedup import allowed_edits, near_equal, remove_repeated_lines, within_edits
from tidemark.llm.pieces import MODEL_FILE, Transducer, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), MODEL_FILE)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distance_matches_plain_table():
    rng = random.Random(1)
    for _ in range(3000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 8))) for _ in "ab")
        for most in range(4):
            assert near_equal(a, b, most) == within_edits(a, b, most) == (edits(a, b) <= most)


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_removed_lines_match_brute_force(spark, most):
    rng = random.Random(most)
    lines = ["".join(rng.choices("abc dé中", k=rng.randint(20, 45))) for _ in range(12)]
    for line in list(lines):
        for _ in range(4):
            letters = list(line)
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(letters))
                letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            lines.append("".join(letters))
    texts = [None, "", "\n\n"] + ["\n".join(rng.choices(lines + ["short", ""], k=rng.randint(1, 6))) for _ in range(50)]
    rows = [(5 * k, text, "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, line string").repartition(4)
    seen, want = [], {}
    for doc_id, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            again = any(line == other or min(len(line), len(other)) >= 24 and edits(line, other) <= most for other in seen)
            if len(line) >= 24 or len(line.split()) > 1:
                seen.append(line)
            if not again:
                kept.append(line)
        want[doc_id] = None if text is None else "\n".join(kept)
    got = remove_repeated_lines(docs, most)
    assert got.columns == ["doc_id", "text", "line", "n_lines", "n_removed"]
    assert {row.doc_id: row.text for row in got.collect()} == want
    assert remove_repeated_lines(docs.limit(0), most).count() == 0


def test_short_lines_go_only_as_exact_repeats(spark):
    texts = ["All rights reserved.\nThe.\n\n  ", "The.\nAll rights reserved.\n\nAll rights reserved!\n  "]
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {row.doc_id: row.text for row in got.collect()} == {0: texts[0], 1: "The.\n\nAll rights reserved!\n  "}


def test_longer_lines_may_differ_more(spark):
    assert [allowed_edits(length) for length in (24, 39, 40, 99, 100, 400, 1000)] == [1, 1, 2, 4, 5, 10, 15]
    rng = random.Random(6)
    lines = []
    for length in (24, 38, 40, 41, 60, 99, 100, 101, 143, 145, 200, 260, 400):
        line = "".join(rng.choices("abcdefgh ", k=length))
        lines.append(line)
        for more in (-1, 0, 0, 1):
            letters = list(line)
            # Spread evenly, which leaves the shortest equal runs.
            spots = allowed_edits(length) + more
            for k in reversed(range(spots)):
                letters[(k + 1) * length // (spots + 1)] = rng.choice(["", "x"])
            lines.append("".join(letters))
    rng.shuffle(lines)
    want = {k for k, line in enumerate(lines)
            if len(line) >= 24 and any(len(other) >= 24 and edits(line, other) <= allowed_edits(min(len(line), len(other))) for other in lines[:k])}
    assert len(want) > 30
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string").repartition(4))
    assert {row.doc_id for row in got.collect() if row.n_removed} == want


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
def test_encoding_is_the_models_own(spark):
    with open(MODEL, "rb") as file:
        transducer = Transducer(file.read())
    rng = random.Random(4)
    marks = [" ", "  ", "\n", "a", "e", "th", "the", "ing", "é", "ﬁ", "中", "\U0001f600", "\t", "0", "12", "...", "(", "),", "-", "X", "▁", "   ", "un"]
    texts = [None, "", " "] + ["".join(rng.choices(marks, k=rng.randint(0, 14))) for _ in range(3000)]
    for text in texts[1:]:
        assert list(transducer.encode(text)) == transducer.model.encode(text)
    rows = {row.doc_id: row for row in encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), MODEL).collect()}
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].ids == transducer.model.encode(text or "")
        assert rows[doc_id].decoded == (text or "").replace("▁", " ")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
def test_an_idle_process_forgets_the_model(monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_IDLE", 0.3)
    with open(MODEL, "rb") as file:
        model = file.read()
    with pieces.borrowed(model) as first:
        pass
    with pieces.borrowed(model) as second:
        time.sleep(0.5)
        assert second is first and pieces.compiled.cache_info().currsize == 1
    time.sleep(0.8)
    assert pieces.compiled.cache_info().currsize == 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
def test_a_whole_piece_needs_one_step():
    with open(MODEL, "rb") as file:
        transducer = Transducer(file.read())
    longest = max((name for name in transducer.ids if name.strip("▁").isalpha()), key=len)
    assert transducer.path(longest) == [longest]
    assert set(transducer.arcs) == {""}
