"""Fill-in-the-middle documents and the compressed set of their boundaries."""

import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tidemark.llm.boundaries import ArrayContainer, BitmapContainer, BoundarySet, RunContainer
from tidemark.llm.fill_in_middle import cut, rearrange, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "  \n", "a", " a", "a ", "a  b\tc\n\n", "é ß 漢字 \U0001F600x y", "no<P>thing", "x <S y>< M>", "a b c", "same", "same"]


def test_positions_are_found_by_rank():
    rng = np.random.default_rng(4)
    sparse = np.unique(rng.integers(0, 1 << 16, 300))
    dense = np.unique(rng.integers(0, 1 << 16, 30_000)) + (3 << 16)
    run = np.arange(5 << 16, (6 << 16) + 1000)
    positions = np.concatenate([sparse, dense, run])
    found = BoundarySet(positions)
    assert [type(part) for part in found.containers] == [ArrayContainer, BitmapContainer, RunContainer, RunContainer]
    assert len(found) == len(positions)
    assert [found.select(k) for k in range(0, len(positions), 7)] == positions[::7].tolist()
    assert len(BoundarySet(np.empty(0, np.int64))) == 0


@given(st.text(alphabet=" \t\na.é漢", max_size=40), st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1))
def test_cuts_fall_between_units(text, first, second):
    units = UNIT.findall(text)
    n, before, inside = cut(text, first, second)
    low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    assert (n, text[:before], text[before:before + inside]) == (len(units), "".join(units[:low]), "".join(units[low:high]))
    letters, before, inside = cut(text, first, second, "letter")
    low, high = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    assert (letters, before, before + inside) == (len(text), low, high)


def expected(doc_id: int, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_and_restored(spark):
    texts = ODD_TEXTS * 12 + ["word " * 30_000 + "end", "<" * 50 + " > " * 50]
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id bigint, text string, form string")
    made = rearrange(docs)
    got = {row.doc_id: row for row in made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()}
    assert {row.form for row in got.values()} == {"plain", "spm", "psm"}
    for k, text in enumerate(texts):
        assert got[k][1:6] == expected(k, text or "")
        assert got[k].back == (text or "")
    assert made.limit(0).count() == 0
    assert rearrange(spark.createDataFrame([(None, "a b"), (None, None)], "doc_id bigint, text string")).count() == 2
    assert rearrange(docs.limit(0)).count() == 0
