"""Core jobs plan without Python evaluation, cartesian products or nested-loop joins."""

import re

import pytest
from pyspark.sql import functions as F

from cartlake.functions import rules as R
from cartlake.plans import jobs

CORE = ["parse_events", "cart_events", "receipt_lines", "validated_scans", "validated_transactions",
        "scan_receipt_join", "total_by_store", "total_by_product", "total_by_hour",
        "totals_per_message", "consumer_summary_report", "receipt_total_by_hour",
        "store_hour_totals", "scan_receipt_reconciliation", "receipt_headers",
        "consumer_lag", "consumer_restart_resume", "unit_price_changes", "shopper_sessions"]
FORBIDDEN = ["ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", CORE)
def test_plan_is_jvm_only_and_pairwise_free(spark, sf01, name):
    plan = getattr(jobs, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_match_and_validation_do_not_shuffle_beyond_the_spread(spark, sf01):
    # The only exchange is the round-robin spread of the single-file scan.
    for name in ("scan_receipt_join", "validated_scans", "validated_transactions"):
        plan = getattr(jobs, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") <= 1 and "hashpartitioning" not in plan.lower()


@pytest.mark.parametrize("name", ["cart_events", "validated_transactions", "receipt_headers",
                                  "unmatched_receipt_lines", "total_by_store"])
def test_payloads_are_read_once(spark, sf01, name):
    plan = getattr(jobs, name)(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_number_rules_match_their_text_once(spark):
    text = spark.createDataFrame([("1",)], "t string")
    for rule in (R.int_rule, R.amount_rule):
        # Within an array, where equal expressions are each evaluated.
        numbers = text.select(F.transform(F.split("t", ","), rule).alias("numbers"))
        assert numbers._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") == 1


@pytest.mark.parametrize("name, comparisons", [("scan_receipt_join", 1)])
def test_scans_are_compared_with_lines_at_most_once(spark, sf01, name, comparisons):
    plan = getattr(jobs, name)(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\.ean = lambda \w+#\d+\.ean", plan)) == comparisons
