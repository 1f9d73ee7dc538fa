"""Snapshots: copies collapse, differing versions are quarantined, whole rows move once."""

from __future__ import annotations

from kiezmarkt.sources import store
from tests.test_plans import plan_of


def test_copies_collapse_and_conflicts_are_quarantined(spark):
    rows = [(1, "a", ["x"]), (1, "a", ["x"]), (2, "b", None), (2, "b", []), (3, None, None), (3, None, None), (4, "d", ["y", None])]
    rows = [(*r, None) for r in rows] + [(5, "e", None, None), (5, None, None, "e"), (6, "f", [None, "y"], ""), (6, "f", ["y", None], "")]
    keep, conflict = store.collapse_copies(spark.createDataFrame(rows, "id long, title string, tags array<string>, city string"))
    assert sorted(r.id for r in keep.collect()) == [1, 3, 4]
    assert {tuple(map(str, r)) for r in keep.collect()} == {tuple(map(str, r)) for r in rows if r[0] in (1, 3, 4)}
    assert [r.reason for r in conflict.collect()] == ["conflicting_id"] * 6
    plan = plan_of(keep)
    assert "SortAggregate" not in plan and "max(struct" not in plan
