"""Payload readability agrees with a strict JSON parser on generated, damaged payloads.

The payloads are made up for this test.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlake.operators import events as E
from tests import brute_force as BF

LEAF = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                 st.text(alphabet="ab ,[]{}\"\\", max_size=6))
EVENT = st.fixed_dictionaries({"properties": st.dictionaries(
    st.sampled_from(["storeId", "timestamp", "trackingType", "x"]), LEAF, max_size=3)})
DOC = st.one_of(EVENT, st.lists(EVENT, max_size=3),
                st.lists(st.one_of(EVENT, LEAF), min_size=1, max_size=3), LEAF)
DAMAGE = st.sampled_from(["none", "repeat", "truncate", "comma", "junk", "bom", "space", "twice"])


def damage(text, how, cut):
    return {"none": text, "truncate": text[: max(0, len(text) - cut)], "comma": text + ",",
            # A repeated key is unusual, yet valid JSON.
            "repeat": '{"properties": {"x": 1, "x": ' + text + '}, "properties": null}',
            "junk": text + " x", "bom": "\ufeff" + text, "space": "\t\r\n " + text + " \n",
            "twice": text + text}[how]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(DOC, DAMAGE, st.integers(1, 5), st.booleans()), min_size=20, max_size=80))
def test_readability_matches_json(spark, cases):
    values = []
    for doc, how, cut, indent in cases:
        values.append(damage(json.dumps(doc, indent="\t" if indent else None), how, cut))
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.ok for r in df.select(E.is_readable(F.col("value")).alias("ok")).collect()]
    assert got == [BF.events_of(v) is not None for v in values]
