"""Queries over search requests and the item history against plain SQL statements run by DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_frame
from shelfmap.config import DEFAULT
from shelfmap.operators.item_history import update_history
from shelfmap.plans import request_queries as Q
from shelfmap.plans import request_sql as X
from shelfmap.sources.store import Store
from shelfmap.sources.tables import Inputs, read_snapshot

CASES = [
    (Q.search_quality_daily, X.SEARCH_QUALITY_SQL, ["day"]),
    (Q.query_reformulations, X.REFORMULATIONS_SQL, ["from_query", "to_query"]),
    (Q.keyword_item_appeal, X.ITEM_APPEAL_SQL, ["term_query", "item_id"]),
    (Q.related_items, X.RELATED_ITEMS_SQL, ["item_id", "other_id"]),
    (Q.item_history_merge, X.ITEM_HISTORY_SQL, ["id", "valid_from"]),
    (Q.recategorised_click_impact, X.RECATEGORISED_CLICKS_SQL, ["then_cid", "now_cid"]),
    (Q.unmapped_item_categories, X.UNMAPPED_ITEM_CATEGORIES_SQL, ["item_id"]),
    (Q.profile_next_day_accuracy, X.NEXT_DAY_ACCURACY_SQL, ["term_query"]),
    (Q.stream_click_attribution, X.CLICK_ATTRIBUTION_SQL, None),
    (Q.stream_search_sessions_late, X.LATE_SESSIONS_SQL, ["visitor_id", "session_start"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql, key):
    folder = request.getfixturevalue(which)
    expected = duck_frame(folder, sql)
    assert len(expected)
    assert_same(query(spark, folder), expected, key)


def test_merging_a_snapshot_again_changes_nothing(spark, mid_dir, scratch_dir):
    inputs, day = Inputs(spark, mid_dir), DEFAULT.bizdate
    items = read_snapshot(inputs.item, day)
    once = update_history(Store(spark, scratch_dir + "/a"), inputs.table("item_history"), items, day)
    twice = update_history(Store(spark, scratch_dir + "/b"), once, items, day)
    assert_same(twice, once.toPandas(), ["id", "valid_from"])
