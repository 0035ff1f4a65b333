"""Column helpers against plain-Python equivalents."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from starledger.functions import json as J
from starledger.functions import times as T
from starledger.functions.hashing import fact_id, hmac_sha256_hex
from starledger.functions.text import is_blank


@pytest.mark.parametrize("key", ["k", "made-up-key-for-tests", "x" * 100, "clé"])
def test_keyed_tokens_are_rfc2104_hmac(spark, key):
    values = ["c-1", "9f3c2a71-5d0e-4c8b-a6e2-00000000c0de", "Łodwin", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(hmac_sha256_hex(key, F.col("v"))).collect()]
    want = [hmac.new(key.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values]
    assert got == want


def test_fact_id_is_sha256_of_the_joined_text(spark):
    df = spark.createDataFrame([("line-1", "lsn:42")], "i string, p string")
    got = df.select(fact_id("order_line", F.col("i"), F.col("p"))).first()[0]
    assert got == hashlib.sha256(b"order_line:line-1:lsn:42").hexdigest()


@pytest.mark.parametrize("text,blank", [(None, True), ("", True), ("  ", True), ("\\t", True), ("None", True),
                                        (" NULL\\n", True), ("\\u00a0null\\u3000", True), ("nul", False),
                                        ("x", False), ("0", False)])
def test_blank_text(spark, text, blank):
    value = None if text is None else text.encode().decode("unicode_escape")
    df = spark.createDataFrame([(value,)], "s string")
    assert df.select(is_blank(F.col("s"))).first()[0] is blank


@pytest.mark.parametrize("raw,state,day", [
    ('"2026-05-07T23:30:00-05:00"', "ok", "2026-05-07"),
    ('"2026-05-07T10:00:00Z"', "ok", "2026-05-07"),
    ('"2026-05-07 10:00"', "ok", "2026-05-07"),
    ('"2026-05-07"', "ok", "2026-05-07"),
    ('{"$date": 1770016855657}', "ok", "2026-02-02"),
    ('{"$date": "2026-02-02T01:00:00+03:00"}', "ok", "2026-02-02"),
    ('{"$date": null}', "null", None),
    ("null", "null", None),
    ('"20260507T103000"', "bad", None),
    ('"2026-02-30"', "bad", None),
    ('"yesterday"', "bad", None),
    ('""', "bad", None),
    ("1770016855657", "bad", None),
    ('{"date": 1}', "bad", None),
])
def test_time_values(spark, raw, state, day):
    df = spark.createDataFrame([(raw,)], "s string").select(F.parse_json("s").alias("v"))
    r = T.add_time(df, "v", "t").first()
    assert r.t_state == state
    assert (str(r.t_day) if r.t_day else None) == day


@pytest.mark.parametrize("raw,truthy", [("0", False), ("0.0", False), ('""', False), ("false", False),
                                        ("null", False), ("[]", False), ("{}", False), ('"0"', True),
                                        ("1", True), ('"x"', True), ("true", True), ("[0]", True)])
def test_truthiness(spark, raw, truthy):
    df = spark.createDataFrame([(raw,)], "s string").select(F.parse_json("s").alias("v"))
    assert df.select(J.is_truthy(F.col("v"))).first()[0] is truthy


@pytest.mark.parametrize("raw,value", [("3", 3), ("2.7", 2), ("-2.7", -2), ("true", 1), ('"12"', 12),
                                       ('"2.7"', None), ('"n/a"', None), ("null", None), ("1e30", None)])
def test_whole_numbers(spark, raw, value):
    df = spark.createDataFrame([(raw,)], "s string").select(F.parse_json("s").alias("v"))
    assert df.select(J.whole_number(F.col("v"), "int")).first()[0] == value


def test_members_tell_absent_from_null(spark):
    df = spark.sql("""SELECT parse_json(j) AS v FROM VALUES ('{"a": null, "c": 1, "d": {"e": 2}}'), ('"text"'), ('null') AS t(j)""")
    df = df.select(J.members(F.col("v"), {"a": "variant", "b": "variant", "d": "string"}).alias("m"))
    rows = df.select(F.is_variant_null("m.a").alias("a"), F.col("m.b").isNull().alias("b"), "m.d", F.col("m").isNull().alias("none")).collect()
    assert [tuple(r) for r in rows] == [(True, True, '{"e":2}', False), (False, True, None, True), (False, True, None, True)]


def test_the_type_of_a_value_is_derived_once(spark):
    df = spark.sql("SELECT parse_json(j) AS v FROM VALUES ('1') AS t(j)").select(J.kind(F.col("v")).alias("k"))
    plan = df._jdf.queryExecution().analyzed().toString()
    assert plan.count("schema_of_variant") == 1
