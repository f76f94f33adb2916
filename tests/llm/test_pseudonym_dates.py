"""Every date of a century gets its own pseudonym, a date written alike."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.llm.pseudonyms import pseudonym, pseudonymize


@pytest.mark.parametrize("forms", [["%Y-%m-%d"], ["%d/%m/%Y", "%m/%d/%Y"], ["%d.%m.%Y", "%m.%d.%Y"]])
def test_dates_of_a_century_stay_apart(spark, forms):
    days = [dt.date(1900, 1, 1) + dt.timedelta(days=k) for k in range(36_524)]
    written = sorted({day.strftime(form) for day in days for form in forms})
    rows = spark.createDataFrame([(text,) for text in written], "old string").repartition(8).select("old", pseudonym(F.col("old"), "key").alias("new")).collect()
    # A permutation of the dates of the century that can be written so.
    assert sorted(row.new for row in rows) == written
    assert sum(row.old == row.new for row in rows) < 20


def test_far_and_false_dates(spark):
    # Dates made up for the test.
    texts = ["9999-12-31", "31/12/9999", "2000-02-29", "1900-02-29", "31.04.2001", "0000-01-01", "2001-13-01", "29/02/2004"]
    docs = spark.createDataFrame([(k, f"on {text}, he said") for k, text in enumerate(texts)], "doc_id int, text string")
    got = {row.doc_id: row.text[3:13] for row in pseudonymize(docs, "key").collect()}
    assert got[0] != texts[0] and dt.date.fromisoformat(got[0]).year >= 9900
    assert got[1] != texts[1] and got[1][6:8] == "99"
    assert [got[k] for k in range(2, 7)] == texts[2:7]
    assert got[7].startswith("29/02/20")
