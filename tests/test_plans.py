"""Physical plans: no Python in the hot path, no all-pairs joins, pushdown and group limits."""

from __future__ import annotations

import pytest

from kiezmarkt.plans import market
from tests.conftest import data_dir

READ_ONLY = [n for n in dir(market) if not n.startswith("_")
             and getattr(getattr(market, n), "__module__", "") == market.__name__]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_all_pairs_joins(spark, name):
    plan = plan_of(getattr(market, name)(spark, data_dir("sf0.001")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert operator not in plan, operator
    assert "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark):
    plan = plan_of(market.filter_listings(spark, data_dir("sf0.001")))
    pushed = plan[plan.index("PushedFilters: ["):]
    pushed = pushed[:pushed.index("ReadSchema")]
    for test in ("IsNotNull(status)", "IsNotNull(category)", "IsNotNull(price_cents)", "EqualTo(status,active)"):
        assert test in pushed
    assert "ReadSchema: struct<id:bigint,seller_id:bigint,title:string,category:string,price_cents:bigint," in plan
    assert "description" not in plan[plan.index("ReadSchema"):].split("\n")[0]


def test_per_seller_top_k_limits_before_the_shuffle(spark):
    plan = plan_of(market.seller_recent_listings(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_peer_prices_do_not_shuffle_listings_by_category(spark):
    df = market.peer_price_position(spark, data_dir("sf0.001"))
    df.collect()
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin [category" not in plan


@pytest.mark.parametrize("name", ["audit_listings", "listing_quality_overview", "generated_listing_audit"])
def test_findings_are_worked_out_once(spark, name):
    plan = getattr(market, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Beschreibung nennt weder Versand noch Abholung.") == 1
