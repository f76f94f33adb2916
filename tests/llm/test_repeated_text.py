"""Exact removal of repeated passages and bytes against brute force."""

import random

import pytest

from tidemark.llm.repeats import BYTES, Scheme, may_be_among, read_words
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.llm.suffix_dedup import _send_runs, front_coded, merge_runs, remove_repeated_bytes


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Texts made up for the test: shared passages, copies, loops, odd rows."""
    rng = random.Random(seed)
    words = ["the", "on", "ß", "été", "tide", "x" * 40, "mark", "river"]
    passages = [[rng.choice(words) for _ in range(rng.randint(5, 40))] for _ in range(6)]
    texts: list[str | None] = [None, "", " \t\n", "one", "same " * 60, "same " * 60, "ab" * 700]
    for _ in range(40):
        parts = [rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randint(1, 15))]
                 for _ in range(rng.randint(1, 6))]
        texts.append(rng.choice([" ", "\n", "  "]).join(word for part in parts for word in part))
    texts += texts[-3:]
    rng.shuffle(texts)
    return [(7 * k - 20, text) for k, text in enumerate(texts)]


def passages_removed(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            if key in seen:
                gone[k:k + window] = [True] * window
            seen.add(key)
        out[doc_id] = (len(words), sum(gone), b" ".join(word for word, out in zip(words, gone) if not out).decode())
    return out


def bytes_removed(rows, window):
    places, out = {}, {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - window + 1):
            places.setdefault(data[k:k + window], []).append((doc_id, k))
    gone = {doc_id: [False] * len((text or "").encode()) for doc_id, text in rows}
    for found in places.values():
        for doc_id, k in found if len(found) > 1 else ():
            gone[doc_id][k:k + window] = [True] * window
    for doc_id, text in rows:
        flags = gone[doc_id]
        gaps = sum(flag and not (k and flags[k - 1]) for k, flag in enumerate(flags))
        kept = bytes(byte for byte, flag in zip((text or "").encode(), flags) if not flag)
        out[doc_id] = (len(flags), sum(flags), gaps, kept)
    return out


@pytest.mark.parametrize("window,group", [(6, 10_000), (3, 10_000), (6, 1)])
def test_passages_match_brute_force(spark, window, group):
    rows = made_up_texts(window)
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id bigint, text string, anchor string").repartition(5)
    got = {row.doc_id: (row.n_words, row.n_removed, row.kept) for row in remove_repeated_passages(docs, window, group).collect()}
    assert got == passages_removed(rows, window)


@pytest.mark.parametrize("window,group", [(70, 10_000), (30, 10_000), (30, 1)])
def test_bytes_match_brute_force(spark, window, group):
    rows = made_up_texts(window)
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id bigint, text string, first string").repartition(5)
    got = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in remove_repeated_bytes(docs, window, group).collect()}
    assert got == bytes_removed(rows, window)


def test_marks_lose_no_key_and_rule_out_others(spark):
    rows = spark.createDataFrame([(k, "clash") for k in [None, *range(-1000, 1000)]], "key bigint, _other string")
    keys = rows.filter("key % 7 = 0").select("key")
    flags = {row.key: row.likely for row in may_be_among(rows, "key", keys, "likely").collect()}
    assert len(flags) == 2001
    assert all(flags[k] for k in range(-1000, 1000) if k % 7 == 0)
    assert sum(flags.values()) < 300
    assert not any(row.likely for row in may_be_among(rows, "key", keys.limit(0), "likely").collect())


def test_suffixes_are_cut_and_sorted_in_one_process(spark):
    docs = spark.createDataFrame([(1, "ab" * 20)], "doc_id bigint, text string")
    wanted = spark.createDataFrame([(7, 8, 1, 0, 2, 1, 1)], "anchor bigint, context bigint, doc_id bigint, start bigint, windows int, ahead int, copies bigint")
    sent = _send_runs(docs, wanted, Scheme(BYTES, 10, 4), 1)
    assert sent._jdf.queryExecution().optimizedPlan().toString().count("MapIn") == 1
    assert [(row.part, row.doc_id, row.start, row.before) for row in sent.collect()] == [(0, [1], [0], [b"a"])]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert remove_repeated_bytes(docs).count() == 0


def test_merging_runs_sorts_and_gives_shared_lengths():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(1, 30))) for _ in range(7)]
    merged = [(runs[run][row], shared) for run, row, shared in merge_runs([front_coded(run) for run in runs])]
    assert [text for text, _ in merged] == sorted(text for run in runs for text in run)
    for (a, _), (b, shared) in zip(merged, merged[1:]):
        assert a[:shared] == b[:shared] and (a[shared:shared + 1] != b[shared:shared + 1] or a == b)


def test_words_longer_than_a_stretch_are_told_apart():
    long = b"x" * 600_000
    codes, starts, ends = read_words(b" ".join([b"a", long, b"b", long, long + b"y", b"a"]))
    assert codes[1] == codes[3] != codes[4] and codes[0] == codes[5] != codes[2]
    assert ends[1] - starts[1] == len(long)
