"""The follower-count rule on generated texts, against a plain Python statement of it."""

import re
from decimal import Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from poststream.functions.counts import parse_abbreviated_count

_RULE = re.compile(r"[ \t\n\r\f\v]*([+-]?)([0-9]+)(?:\.([0-9]+))?([kMB]?)[ \t\n\r\f\v]*")
_SCALE = {"": 0, "k": 3, "M": 6, "B": 9}


def expected(text):
    m = _RULE.fullmatch(text) if text is not None else None
    if not m:
        return None
    sign, whole, frac, suffix = m.group(1), m.group(2), m.group(3) or "", m.group(4)
    value = int(Decimal(f"{sign}{whole}.{frac or 0}").scaleb(_SCALE[suffix]).to_integral_value(rounding="ROUND_DOWN"))
    return value if -(2 ** 63) <= value < 2 ** 63 else None


pieces = st.sampled_from(["", " ", "\t", "\n", "+", "-", "0", "7", "893", "12", "9999999999", "99999999999999999999",
                          ".", ".5", ".2345", ".9999999999", "k", "M", "B", "K", "m", ",", "_", "x", "1k2"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(pieces, min_size=0, max_size=6).map("".join), min_size=1, max_size=40))
def test_counts_match_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_abbreviated_count(F.col("t"))).collect()]
    assert got == [expected(t) for t in texts]
