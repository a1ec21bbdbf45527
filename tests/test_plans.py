"""Physical plans: day filters reach the scan, no Python evaluation, no Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from shelfmap.operators import events
from shelfmap.plans import queries as Q
from shelfmap.plans.daily import DailyJobs
from shelfmap.sources.store import Store
from shelfmap.sources.tables import Inputs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "query",
    [Q.query_leaf_intent, Q.keyword_item_scores, Q.visitor_search_sessions, Q.search_funnel_by_keyword, Q.approx_top_keywords],
    ids=lambda f: f.__name__,
)
def test_core_plans_stay_in_the_jvm(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "pt," in line]
    assert pushed and all("GreaterThanOrEqual(pt,20260604)" in p and "LessThanOrEqual(pt,20261130)" in p for p in pushed if "20260604" in p)
    assert any("GreaterThanOrEqual(pt,20260604)" in p for p in pushed)


def test_snapshot_reads_filter_the_run_day(spark, small_dir):
    text = plan_text(Q.brand_product_counts(spark, small_dir))
    assert "EqualTo(pt,20261130)" in text


def test_scan_reads_only_used_columns(spark, small_dir):
    text = plan_text(Q.late_arrival_report(spark, small_dir))
    assert "ReadSchema: struct<pt:bigint,ts:bigint,event_type:string>" in text


def test_sessions_read_the_log_once(spark, small_dir):
    assert plan_text(Q.visitor_search_sessions(spark, small_dir)).count("Location: ") == 1


def test_reports_run_the_chain_once(spark, small_dir):
    """One scan of the log for the clicks, one for the impressions that make the dictionary."""
    for query in (Q.profile_change_report, Q.dictionary_click_coverage):
        scans = [x for x in plan_text(query(spark, small_dir)).splitlines() if x.startswith("Location: ") and "search_log" in x]
        assert len(scans) == 2


def test_click_features_scan_the_log_once(spark, small_dir, scratch_dir):
    """The log is read for the narrow clicks; both sides of the join read these."""
    jobs = DailyJobs(spark, Inputs(spark, small_dir), Store(spark, scratch_dir))
    assert plan_text(jobs.plan.clicks).count("search_log") == 1
    features = plan_text(events.click_features(jobs.kept_clicks()))
    assert features.count("search_log") == 0 and features.count("kept_clicks") >= 1
