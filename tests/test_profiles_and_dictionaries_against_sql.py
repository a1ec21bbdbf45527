"""Packed profiles, shown categories and dictionaries (all but the free-form weights) against SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_frame
from shelfmap.plans import expected_sql as X
from shelfmap.plans import queries as Q


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_query_profile(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(Q.query_category_profile(spark, folder), duck_frame(folder, X.QUERY_CATEGORY_PROFILE_SQL), ["term_query"])


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_brand_profile(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(Q.brand_category_profile(spark, folder), duck_frame(folder, X.BRAND_CATEGORY_PROFILE_SQL), ["brand_name"])


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_shown_categories(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(Q.search_item_action_stats(spark, folder), duck_frame(folder, X.SHOWN_CATEGORIES_SQL), ["term_query", "cid"])


DICTIONARIES = [
    (Q.query_term_dictionary, X.QUERY_DICTIONARY_TERMS_SQL, ["pt", "raw_query"]),
    (Q.title_term_dictionary, X.TITLE_DICTIONARY_TERMS_SQL, ["pt", "raw_info", "raw_doc"]),
    (Q.category_term_dictionary, X.CATEGORY_DICTIONARY_TERMS_SQL, ["raw_info", "raw_cate"]),
    (Q.brand_term_dictionary, X.BRAND_DICTIONARY_TERMS_SQL, ["raw_info", "raw_brand"]),
]


@pytest.mark.parametrize("query,sql,key", DICTIONARIES, ids=[d[0].__name__ for d in DICTIONARIES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_dictionary_rows(spark, request, which, query, sql, key):
    folder = request.getfixturevalue(which)
    got = query(spark, folder)
    weights = got.columns[-1]
    assert got.where(f"{weights} = '' OR {weights} IS NULL").count() == 0
    assert_same(got.drop(weights), duck_frame(folder, sql), key)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_threshold_grades(spark, request, which):
    folder = request.getfixturevalue(which)
    got = Q.threshold_grade_profiles(spark, folder)
    assert_same(got, duck_frame(folder, X.THRESHOLD_GRADES_SQL), ["term_query", "level", "rank"])
