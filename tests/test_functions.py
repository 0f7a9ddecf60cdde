import json

from pyspark.sql import functions as F

from tidewater.functions.html import html_escape, wall_clock
from tidewater.functions.jsontext import is_single_object, json_integer_or_string, json_string, text_object
from tidewater.functions.numbers import decimal_or_null, integer_or_null


def test_integer_text_rule(spark):
    cases = [("12", 12), ("-0", 0), ("007", 7), ("12\n", None), (" 1", None), ("+1", None), ("1.0", None),
             ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648),
             ("9,999", None), ("n/a", None), ("", None), (None, None), ("١٢", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(integer_or_null("s", "int")).collect()]
    assert got == [want for _, want in cases]


def test_bigint_and_decimal_rules(spark):
    df = spark.createDataFrame([("9999999999",), ("99999999999999999999",), ("12.5",), (".5",), ("1e5",)], "s string")
    rows = df.select(integer_or_null("s", "bigint").alias("b"), decimal_or_null("s").alias("d")).collect()
    assert [r.b for r in rows] == [9999999999, None, None, None, None]
    assert [r.d for r in rows] == [9999999999.0, 99999999999999999999.0, 12.5, 0.5, None]


def test_json_literals_parse_back(spark):
    # Made-up awkward text for the test: quotes, backslashes, control and non-ASCII characters.
    texts = ['plain', 'q"uote', 'back\\slash', 'line\nbreak\ttab', 'é ✓', '\x01', '', None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = [r[0] for r in df.select(json_string("s")).collect()]
    assert [json.loads(o) for o in out] == texts
    assert out[4] == '"é ✓"'


def test_integer_or_string_literal(spark):
    df = spark.createDataFrame([("007",), ("n/a",), ("99999999999999999999",), (None,)], "s string")
    out = [r[0] for r in df.select(json_integer_or_string("s")).collect()]
    assert out == ["7", '"n/a"', '"99999999999999999999"', "null"]


def test_text_object_is_compact_and_null_when_empty(spark):
    df = spark.createDataFrame([("n/a", None, "INR"), (None, None, None), ('x"y', "é", None)], "a string, b string, c string")
    out = [r[0] for r in df.select(text_object([("a", F.col("a")), ("b", F.col("b")), ("c", F.col("c"))])).collect()]
    assert out == ['{"a":"n/a","c":"INR"}', None, '{"a":"x\\"y","b":"é"}']


def test_single_object_detection(spark):
    # Made-up message values for the test, including broken ones.
    cases = [('{"a": 1}', True), (' {"a": 1} ', True), ('{}', True), ('{"a": 1', False), ('[{"a": 1}]', False),
             ('12', False), ('"x"', False), ('{"a":1} xyz', False), ('{"a":1},{"b":2}', False), ('', False),
             (None, False)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(is_single_object("s")).collect()]
    assert got == [want for _, want in cases]


def test_html_escape_and_india_time(spark):
    df = spark.createDataFrame([("<a & 'b'>", "2024-01-01 20:00:00"), (None, "2024-06-30 23:59:59")],
                               "t string, ts string").withColumn("ts", F.to_timestamp("ts"))
    rows = df.select(html_escape("t").alias("h"), wall_clock("ts", "Asia/Kolkata", "UTC").alias("w")).collect()
    assert rows[0].h == "&lt;a &amp; &#39;b&#39;&gt;" and rows[1].h == ""
    assert rows[0].w == "2024-01-02 01:30:00" and rows[1].w == "2024-07-01 05:29:59"
