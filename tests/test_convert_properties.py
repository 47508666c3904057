"""Generated text through the integer, float and date conversions."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions.convert import to_date, to_float, to_integer

# Short strings over characters that matter to number parsing.
NUMBERISH = st.text(alphabet=" \t+-.0123456789eE_xX,aZ", max_size=12)
NO_DIGITS = re.compile(r"^\s*[+-]?\.?\s*$")


def _evaluate(spark, values, exprs, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(v,) for v in values], "s string")
        return df.select(*[e(F.col("s")).alias(f"c{i}") for i, e in enumerate(exprs)]).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(NUMBERISH, min_size=50, max_size=200))
def test_integers_follow_the_lenient_cast(spark, values):
    ours = _evaluate(spark, values, [to_integer, lambda c: to_integer(c, wide=True)], "true")
    lenient = _evaluate(spark, values, [lambda c: c.cast("int"), lambda c: c.cast("bigint")], "false")
    for v, mine, theirs in zip(values, ours, lenient):
        if NO_DIGITS.match(v):
            assert mine[0] is None and mine[1] is None, v
        else:
            assert tuple(mine) == tuple(theirs), v


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(NUMBERISH, st.floats(allow_nan=False, allow_infinity=False).map(repr)), min_size=50,
                max_size=200))
def test_floats_follow_the_lenient_cast(spark, values):
    ours = _evaluate(spark, values, [to_float], "true")
    lenient = _evaluate(spark, values, [lambda c: c.cast("float")], "false")
    assert [r[0] for r in ours] == [r[0] for r in lenient]


DATES = st.builds(
    lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
    st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
    st.sampled_from(["", "T00:00:00.000", " 12:30", "T", "x", "\n"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(DATES, min_size=50, max_size=200))
def test_dates_need_a_valid_day_at_the_start(spark, values):
    import datetime as dt

    got = [r[0] for r in _evaluate(spark, values, [to_date], "true")]
    for v, g in zip(values, got):
        head, tail = v[:10], v[10:]
        try:
            expected = dt.date.fromisoformat(head) if tail == "" or tail[0] in "T " else None
        except ValueError:
            expected = None
        assert g == expected, v
