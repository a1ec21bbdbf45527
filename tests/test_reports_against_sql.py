"""Report, catalogue and serving queries against plain SQL statements run by DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_frame
from shelfmap.plans import expected_sql as X
from shelfmap.plans import queries as Q

CASES = [
    (Q.keyword_impressions, X.KEYWORD_IMPRESSIONS_SQL, ["pt", "key_word"]),
    (Q.item_impressions, X.ITEM_IMPRESSIONS_SQL, ["item_id", "key_word"]),
    (Q.visitor_click_summary, X.VISITOR_CLICK_SUMMARY_SQL, ["key_word", "item_id", "raw_uid"]),
    (Q.item_click_counts, X.ITEM_CLICK_COUNTS_SQL, ["key_word", "item_id"]),
    (Q.brand_aliases, X.BRAND_ALIASES_SQL, ["brand_id", "brand_name"]),
    (Q.brand_product_counts, X.BRAND_PRODUCT_COUNTS_SQL, ["brand_id", "brand_name", "leaf_cate_id"]),
    (Q.brand_alias_collisions, X.BRAND_ALIAS_COLLISIONS_SQL, ["brand_name"]),
    (Q.zero_result_keywords, X.ZERO_RESULT_KEYWORDS_SQL, ["key_word"]),
    (Q.client_version_mix, X.CLIENT_VERSION_MIX_SQL, ["os", "version"]),
    (Q.late_arrival_report, X.LATE_ARRIVAL_SQL, ["pt", "lag_days"]),
    (Q.duplicate_event_report, X.DUPLICATE_EVENT_SQL, ["pt"]),
    (Q.search_log_quality_report, X.SEARCH_LOG_QUALITY_SQL, ["pt"]),
    (Q.partition_ready_check, X.PARTITION_READY_SQL, ["table_name"]),
    (Q.category_name_conflicts, X.CATEGORY_NAME_CONFLICTS_SQL, ["name"]),
    (Q.inactive_item_clicks, X.INACTIVE_ITEM_CLICKS_SQL, ["item_id"]),
    (Q.search_funnel_by_keyword, X.SEARCH_FUNNEL_SQL, ["key_word"]),
    (Q.keyword_click_through_rate, X.KEYWORD_CLICK_THROUGH_SQL, ["key_word"]),
    (Q.new_keywords_daily, X.NEW_KEYWORDS_SQL, ["key_word"]),
    (Q.hot_keyword_share, X.HOT_KEYWORD_SQL, ["rank"]),
    (Q.visitor_search_sessions, X.VISITOR_SESSIONS_SQL, ["raw_uid", "session_start"]),
    (Q.serving_live_versions, X.SERVING_LIVE_VERSIONS_SQL, ["rowkey", "write_ts"]),
    (Q.served_profile_staleness, X.SERVED_STALENESS_SQL, ["rowkey"]),
    (Q.term_document_frequency, X.TERM_DOCUMENT_FREQUENCY_SQL, ["pt", "term"]),
    (Q.keyword_variant_groups, X.KEYWORD_VARIANTS_SQL, ["term_query"]),
    (Q.category_daily_click_trend, X.CATEGORY_DAILY_CLICKS_SQL, ["pt", "cate1_id"]),
    (Q.unmapped_item_report, X.UNMAPPED_ITEMS_SQL, ["reason"]),
    (Q.catalogue_snapshot_changes, X.CATALOGUE_CHANGES_SQL, ["table_name", "id", "change"]),
    (Q.query_demo_sample, X.QUERY_DEMO_SAMPLE_SQL, ["rowkey"]),
    (Q.query_brand_affinity, X.QUERY_BRAND_AFFINITY_SQL, ["term_query", "brand_id"]),
    (Q.dictionary_click_coverage, X.DICTIONARY_COVERAGE_SQL, ["stage"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_query_matches_sql(spark, request, which, query, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), duck_frame(folder, sql), key)
