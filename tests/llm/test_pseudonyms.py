"""Pseudonyms of fixed texts, and a plan that computes each only once."""

from tidemark.llm.pseudonyms import pseudonymize

# Personal data made up for the test, and its pseudonyms under the key "key".
PSEUDONYMS = [
    (1, "jo.Doe55@mail.example, +1 (017) 555-7713", "tx.Tto45@mail.example, +1 (647) 918-8210", 2),
    (1, "jo.Doe55@mail.example, +1 (017) 555-7713", "tx.Tto45@mail.example, +1 (647) 918-8210", 2),
    (None, "from 97.51.17.173.", "from 210.160.20.36.", 1),
    (2, "deadbeef" * 4 + " and x" + "deadbeef" * 4, "fac2f1e09408fe6c085ee347314808bb and x" + "deadbeef" * 4, 1),
    (3, "4111-1111-1111-1111", "3536-6533-6287-3575", 1),
    (4, "@ + 12", "@ + 12", 0),
    (5, "", "", 0),
    (6, None, None, 0),
]


def replaced(spark):
    return pseudonymize(spark.createDataFrame([row[:2] for row in PSEUDONYMS], "doc_id bigint, text string"), "key")


def test_pseudonyms_stay_the_same_under_a_key(spark):
    assert sorted(map(tuple, replaced(spark).collect()), key=str) == sorted(((row[0], *row[2:]) for row in PSEUDONYMS), key=str)


def test_each_value_is_found_and_permuted_once(spark):
    plan = replaced(spark)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
    # Letters and digits of an address, phone, secret, network address, four groups of dates, card.
    assert plan.count("sha2(") == 10
