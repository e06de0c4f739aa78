"""Strict number parsing agrees with a plain statement of the rule on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from podium.functions.columns import parse_decimal, parse_whole

WHOLE = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*")
DECIMAL = re.compile(r"[ \t\n\x0b\f\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\n\x0b\f\r]*")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

texts = st.text(alphabet="0123456789+-. \tNAe x", max_size=8) | st.from_regex(r"\s?[+-]?[0-9]{0,11}(\.[0-9]{0,3})?\s?", fullmatch=True)


def expected_whole(s):
    m = WHOLE.fullmatch(s) if s is not None else None
    if not m:
        return None
    v = int(m.group(1))
    return v if INT_MIN <= v <= INT_MAX else None


def expected_decimal(s):
    m = DECIMAL.fullmatch(s) if s is not None else None
    return float(m.group(1)) if m else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=50, max_size=300))
def test_parsing_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_whole("s").alias("w"), parse_decimal("s").alias("d")).collect()
    for value, row in zip(values, got):
        assert row.w == expected_whole(value), value
        assert row.d == expected_decimal(value), value
