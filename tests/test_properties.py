"""Property checks over generated text, one Spark job per generated batch."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.jsontext import json_string, text_object
from tidewater.functions.numbers import integer_or_null

INT_RANGE = (-(2 ** 31), 2 ** 31 - 1)
DIGITS = re.compile(r"-?[0-9]+")
STRING_LITERAL = re.compile(r'"(?:[^"\\]|\\.)*"')

texts = st.one_of(
    st.integers(min_value=-(2 ** 40), max_value=2 ** 40).map(str),
    st.from_regex(r"\A-?0*[0-9]{1,12}\Z", fullmatch=True),
    st.text(alphabet=st.sampled_from(list("0123456789-+., \n\tae")), max_size=12),
    st.text(max_size=8),
)


def expected_int(text):
    """An optional minus and ASCII digits, within 32-bit range."""
    if text is None or not DIGITS.fullmatch(text) or not text.isascii():
        return None
    value = int(text)
    return value if INT_RANGE[0] <= value <= INT_RANGE[1] else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=60))
def test_integer_rule_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(integer_or_null("s", "int")).collect()]
    assert got == [expected_int(v) for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=10)), st.one_of(st.none(), st.text(max_size=10))),
                min_size=1, max_size=40))
def test_rescued_objects_parse_back(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(text_object([("a", F.col("a")), ("b", F.col("b"))]).alias("o"),
                     json_string("a").alias("j")).collect()
    for (a, b), row in zip(pairs, rows):
        want = {k: v for k, v in (("a", a), ("b", b)) if v is not None}
        assert (json.loads(row.o) if row.o is not None else {}) == want
        if row.o is not None:
            assert list(json.loads(row.o)) == list(want)  # entries keep their order
            outside_strings = STRING_LITERAL.sub("", row.o)
            assert not any(c.isspace() for c in outside_strings)  # compact
        assert json.loads(row.j) == a
