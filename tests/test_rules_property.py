"""The Spark validation rules agree with the plain-Python model on generated text."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlake.functions import rules as R
from tests import brute_force as BF

TEXT = st.lists(
    st.text(alphabet="0123456789+-., \t\nxeE", max_size=24), min_size=50, max_size=200)


@pytest.mark.parametrize("ansi", ["true", "false"])
@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXT)
def test_rules_match_model(spark, ansi, values):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", R.int_rule(F.col("t")).alias("i"), R.long_rule(F.col("t")).alias("l"),
                    R.amount_rule(F.col("t")).alias("a"),
                    R.epoch_ms_to_timestamp(F.col("t")).alias("ts")).collect()
    for r in got:
        assert r.i == BF.int_rule(r.t), r.t
        assert r.l == BF.long_rule(r.t), r.t
        assert r.a == BF.amount_rule(r.t), r.t
        assert r.ts == BF.time_rule(r.t), r.t
    spark.conf.set("spark.sql.ansi.enabled", "true")
