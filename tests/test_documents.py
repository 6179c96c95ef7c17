"""Extractors on hand-built documents, including odd and broken ones.

All documents here are made up for the tests.
"""

import pytest
from conftest import docs_frame
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlens.functions.documents import content_problem, parse_document
from ledgerlens.operators import extract as ex
from ledgerlens.plans import quality


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_parse_document_accepts_exactly_one_value(spark):
    texts = ['{"a":1}', "  [1, 2]\n", "", "  \n\t ", '{"a":1} x', "{} {}", '{"a":[1,2', "null", "5"]
    df = spark.createDataFrame([(t,) for t in texts], "c STRING")
    out = df.select(
        F.col("c"), parse_document(F.col("c")).isNull().alias("bad"), content_problem(F.col("c"), parse_document(F.col("c"))).alias("why")
    ).collect()
    got = {r["c"]: (r["bad"], r["why"]) for r in out}
    assert got['{"a":1}'] == (False, None)
    assert got["  [1, 2]\n"] == (False, None)
    assert got[""] == (True, "empty")
    assert got["  \n\t "] == (True, "blank")
    assert got['{"a":1} x'] == (True, "invalid_json")
    assert got["{} {}"] == (True, "invalid_json")
    assert got['{"a":[1,2'] == (True, "invalid_json")
    assert got["null"] == (False, None)
    assert got["5"] == (False, None)


def test_first_instrument_only_and_nulls(spark):
    doc = (
        '{"data":{"transactionData":[{"name":"Others","paymentInstruments":[{"count":3,"amount":7.5},'
        '{"count":9,"amount":9}]},{"name":null,"paymentInstruments":[{"count":null,"amount":4}]},'
        '{"name":"Others","paymentInstruments":[{"count":5000000000,"amount":1.5e13}]}]}}'
    )
    out = rows(ex.extract_agg_trans(docs_frame(spark, [("s & t", 2020, 1, doc)])))
    assert sorted(out, key=repr) == sorted(
        [
            ("s & t", 2020, 1, "Others", 3, 7.5),
            ("s & t", 2020, 1, None, None, 4.0),
            ("s & t", 2020, 1, "Others", 5000000000, 1.5e13),
        ],
        key=repr,
    )


@pytest.mark.parametrize(
    "doc",
    [
        '{"data":{"transactionData":[{"name":"Others","paymentInstruments":[]}]}}',
        '{"data":{"transactionData":[{"paymentInstruments":[{"count":1,"amount":2}]}]}}',
        '{"data":{"transactionData":[{"name":"x","paymentInstruments":[{"amount":2}]}]}}',
        '{"data":{"transactionData":null}}',
        '{"data":null}',
        "",
        '{"data":{"transactionData":[',
    ],
)
def test_strict_extractor_fails_on_incomplete_documents(spark, doc):
    good = '{"data":{"transactionData":[{"name":"a","paymentInstruments":[{"count":1,"amount":2}]}]}}'
    df = docs_frame(spark, [("s", 2020, 1, good), ("s", 2020, 2, doc)])
    with pytest.raises(PySparkException):
        ex.extract_agg_trans(df).select("state").collect()


def test_verdict_names_the_first_broken_rule(spark):
    good = '{"name":"a","paymentInstruments":[{"count":null,"amount":2},{}]}'
    unnamed = '{"paymentInstruments":[{"count":1,"amount":2}]}'
    empty, null = '{"name":"a","paymentInstruments":[]}', '{"name":null,"paymentInstruments":null}'
    lists = {
        "": None,
        good: None,
        f"{good},{null}": "missing_key",
        f"{null},{empty}": "empty_metric",
        f"{empty},{unnamed}": "missing_key",
        f"{empty},null": "missing_key",
        f"{good},5": "missing_key",
    }
    cases = {f'{{"data":{{"transactionData":[{entries}]}}}}': reason for entries, reason in lists.items()}
    cases |= {"null": "missing_list", '{"data":{"transactionData":{}}}': "missing_list", "": "invalid_json", "{} {}": "invalid_json"}
    docs = docs_frame(spark, [("s", 2020, 1, text) for text in [*cases, None]])
    found = quality.document_verdicts(docs, "transactionData", "paymentInstruments").select("content", "reason", "valid")
    assert {r[0]: r[1:] for r in rows(found)} == {c: (why, why is None) for c, why in (cases | {None: "invalid_json"}).items()}


def test_rules_are_checked_once_per_document(spark):
    docs = docs_frame(spark, [("s", 2020, 1, "{}")])
    verdicts = quality.document_verdicts(docs, "transactionData", "paymentInstruments")
    assert verdicts._jdf.queryExecution().optimizedPlan().toString().count("array_min(") == 1


def test_empty_list_gives_no_rows(spark):
    df = docs_frame(spark, [("s", 2020, 1, '{"data":{"transactionData":[]}}')])
    assert rows(ex.extract_agg_trans(df)) == []


def test_agg_users_defaults_and_placeholders(spark):
    devices = (
        '{"data":{"aggregated":{"registeredUsers":10,"appOpens":40},'
        '"usersByDevice":[{"brand":"X","count":6,"percentage":0.6},{"count":3},{"brand":null}]}}'
    )
    no_devices = '{"data":{"aggregated":{"registeredUsers":10,"appOpens":40},"usersByDevice":null}}'
    df = docs_frame(
        spark,
        [("a", 2020, 1, devices), ("b", 2020, 1, no_devices), ("c", 2020, 1, ""), ("d", 2020, 1, '{"data":{"aggr')],
    )
    got = sorted(rows(ex.extract_agg_users(df)), key=repr)
    want = sorted(
        [
            ("a", 2020, 1, "X", 6, 40, 10, 40, 0.6),
            ("a", 2020, 1, "Unknown", 3, 40, 10, 40, 0.0),
            ("a", 2020, 1, None, 0, 40, 10, 40, 0.0),
            ("b", 2020, 1, None, 0, 0, 0, 0, 0.0),
            ("c", 2020, 1, None, 0, 0, 0, 0, 0.0),
            ("d", 2020, 1, None, 0, 0, 0, 0, 0.0),
        ],
        key=repr,
    )
    assert got == want
    shares = sorted(rows(ex.extract_device_shares(df)), key=repr)
    assert shares == sorted(
        [
            ("a", 2020, 1, "X", 6, 0.6),
            ("a", 2020, 1, "Unknown", 3, 0.0),
            ("a", 2020, 1, None, 0, 0.0),
            ("c", 2020, 1, None, 0, 0.0),
            ("d", 2020, 1, None, 0, 0.0),
        ],
        key=repr,
    )
    with pytest.raises(PySparkException):
        ex.extract_device_totals(df).collect()


def test_map_users_keeps_identical_rows_and_placeholders(spark):
    two = '{"data":{"hoverData":{"d1":{"registeredUsers":5},"d2":{"registeredUsers":5}}}}'
    df = docs_frame(spark, [("s", 2020, 1, two), ("s", 2020, 2, '{"data":{}}'), ("s", 2020, 3, " ")])
    assert sorted(rows(ex.extract_map_users(df))) == [(("s", 2020, 1, 5, 0)), ("s", 2020, 1, 5, 0), ("s", 2020, 3, 0, 0)]
    keyed = sorted(rows(ex.extract_map_users(df, keep_keys=True)), key=repr)
    assert ("s", 2020, 1, "d1", 5, 0) in keyed and ("s", 2020, 3, None, 0, 0) in keyed


def test_top_lists(spark):
    national = '{"data":{"states":null,"pincodes":[{"entityName":null,"metric":{"count":1,"amount":2}}]}}'
    df = docs_frame(spark, [("n", 2021, 1, national)], with_state=False)
    assert rows(ex.extract_top_trans(df)) == [(None, 2021, 1, "pincodes", 1, 2.0)]
    users = '{"data":{"states":null,"districts":[{"registeredUsers":4}],"pincodes":[{"name":"012345"}]}}'
    udf = docs_frame(spark, [("s", 2021, 1, users), ("t", 2021, 1, '{"data":null}')])
    assert sorted(rows(ex.extract_top_users(udf))) == [("012345", 2021, 1, 0), ("Unknown", 2021, 1, 4)]
    keyed = sorted(rows(ex.extract_top_users(udf, keep_keys=True)))
    assert keyed == [("s", "012345", 2021, 1, "pincodes", 0), ("s", "Unknown", 2021, 1, "districts", 4)]
    bad = docs_frame(spark, [("n", 2021, 1, '{"data":{"states":[{"entityName":"a"}]}}')], with_state=False)
    with pytest.raises(PySparkException):
        ex.extract_top_trans(bad).collect()
