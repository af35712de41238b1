"""Property tests: the date and ASCII helpers agree with a plain Python
statement of their rules on generated inputs (each batch is one Spark job)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citeframe.functions import  to_ascii


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=20)), min_size=1, max_size=60))
def test_to_ascii_matches_encode_ignore(spark, texts):
    clean = [t if t is None else t.encode("utf-16", "surrogatepass").decode("utf-16", "ignore") for t in texts]
    df = spark.createDataFrame([(t,) for t in clean], "t string")
    got = [r[0] for r in df.select(to_ascii(F.col("t"))).collect()]
    assert got == [None if t is None else t.encode("ascii", "ignore").decode("ascii") for t in clean]
