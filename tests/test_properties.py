"""Property tests: exact rounding and token normalisation agree with Python."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from cartwise.functions.expressions import normalize_token, round_half_even, safe_div

FINITE = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(FINITE, min_size=1, max_size=300), st.sampled_from([0, 2, 4]))
def test_round_half_even_equals_python_round(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.r for r in df.select(round_half_even("v", digits).alias("r")).collect()]
    assert got == [float(round(v, digits)) for v in values]


SPACES = st.sampled_from([" ", "\t", "\n", "\r", " ", " ", "　", " "])
WORDS = st.sampled_from(["view", "Click", "CART_ADD", "purchase", "view click", "x"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.lists(SPACES, max_size=3), WORDS, st.lists(SPACES, max_size=3)), min_size=1, max_size=50))
def test_normalize_token_equals_python_strip_lower(spark, parts):
    texts = ["".join(a) + w + "".join(b) for a, w, b in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(normalize_token("t").alias("n")).collect()]
    assert got == [t.strip().lower() for t in texts]


def test_safe_div_zero_and_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0), (1.0, -1.0)], "n double, d double")
    got = [r.x for r in df.select(safe_div("n", "d").alias("x")).collect()]
    assert got == [0.0, 0.0, 1.5, 0.0]
    assert not any(math.isnan(x) for x in got)
