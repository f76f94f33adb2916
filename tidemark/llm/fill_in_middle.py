"""Rearranges documents so that a model learns to fill in a missing middle.

A document is cut at two of its unit boundaries, and its parts are written in
another order with a sentinel before each: prefix, suffix, middle (psm) or
suffix, prefix, middle (spm).  The boundaries of a text form a compressed set
(``boundaries``) that returns both cut positions by rank.  All draws come from a
hash of the seed and doc_id, so a rerun gives the same cuts on any cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boundaries import BoundarySet

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINEL = "<[PSM]>"
SEED = 42
# Percentage of documents that are rearranged, and of those the percentage
# whose suffix comes first.
REARRANGED = 50
SUFFIX_FIRST = 80


def word_ends(text: np.ndarray) -> np.ndarray:
    """Where the units of a text end, in bytes of its UTF-8 form: a unit is a
    word with the white space before it, or white space at the very end."""
    blank = (text == 0x20) | ((text >= 0x09) & (text <= 0x0D))
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    return np.append(ends, len(text)) if len(text) and blank[-1] else ends


def letter_ends(text: np.ndarray) -> np.ndarray:
    """Where the code points of a text end, in bytes of its UTF-8 form."""
    return np.append(np.flatnonzero((text & 0xC0) != 0x80)[1:], len(text)) if len(text) else np.empty(0, np.int64)


UNITS = {"word": word_ends, "letter": letter_ends}


def cut(text: str | None, first: int, second: int, unit: str = "word") -> tuple[int, int, int]:
    """(units of the text, code points before the middle, code points in it).

    Each draw, taken modulo the number of units plus one, says how many units
    stand before a cut.  Null and empty texts have no units."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    bounds = BoundarySet(np.append(0, UNITS[unit](data)))
    n = len(bounds) - 1
    start, end = (bounds.select(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    opens = (data[:end] & 0xC0) != 0x80
    before = int(np.count_nonzero(opens[:start]))
    return n, before, int(np.count_nonzero(opens)) - before


def draw(k: int, seed: int) -> Column:
    """The k-th draw of a document: 32 bits of a hash of the seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")


def rearrange(docs: DataFrame, seed: int = SEED, unit: str = "word") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``n`` is
    the number of units.  ``form`` is psm, spm or plain; a plain document keeps
    its text and has no cut (null).  Empty texts and texts that hold a sentinel
    are always plain; null texts count as empty, and a null doc_id draws like an
    empty one.  Repeated rows stay and get equal results.
    """
    @F.pandas_udf("n bigint, prefix_chars bigint, middle_chars bigint")
    def cuts(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        rows = [cut(*row, unit) for row in zip(texts, first, second)]
        return pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars"])

    text = F.coalesce("text", F.lit(""))
    form = (F.when((F.col("text") == "") | F.col("text").rlike(SENTINEL) | (draw(2, seed) % 100 >= REARRANGED), "plain")
            .when(draw(3, seed) % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    placed = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", form.alias("form"), cuts("text", draw(0, seed), draw(1, seed)).alias("cut"))
    before, inside = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.substring("text", F.lit(1), before)
    middle = F.substring("text", before + 1, inside)
    suffix = F.substring("text", before + inside + 1, F.length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return placed.select("doc_id", "cut.n", "form", F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
                         F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` started from."""
    parts = F.split(output, SENTINEL)
    order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(order)


def documents_rearranged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form and cuts, with hashes of the rearranged text and of
    the text rebuilt from it."""
    docs = rearrange(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
