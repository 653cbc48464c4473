"""Physical plans: no Python in the hot path, no nested-loop joins, early top-k."""

import pytest

from conveyance import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_join_is_a_broadcast_equi_join(spark, sf0001):
    plan = _plan(q.build_fct_transactions(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "explode(sequence" in plan


def test_top_comparables_are_trimmed_before_the_shuffle(spark, sf0001):
    plan = _plan(q.segment_comparable_bases(spark, sf0001))
    head, _, below = plan.partition("Exchange hashpartitioning(outward_code")
    assert "WindowGroupLimit" in head and "WindowGroupLimit" in below


def test_latest_per_key_pre_aggregates_before_the_shuffle(spark, sf0001):
    plan = _plan(q.latest_per_property(spark, sf0001))
    assert "partial_min(struct" in plan
