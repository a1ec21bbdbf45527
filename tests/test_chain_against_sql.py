"""The category-intent chain against plain SQL statements of the same definitions, run by DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_frame
from shelfmap.operators import grading
from shelfmap.operators.serving import top_leaf
from shelfmap.plans import expected_sql as X
from shelfmap.plans import queries as Q
from shelfmap.plans.build import DailyPlan
from shelfmap.sources.tables import Inputs

CASES = [
    ("tree", X.CATEGORY_TREE_SQL, ["leaf_cate_id"]),
    ("click_features", X.SEARCH_CLICK_FEATURES_SQL, None),
    ("keyword_item_scores", X.KEYWORD_ITEM_SCORES_SQL, ["key_word", "item_id"]),
    ("keyword_category_scores", X.KEYWORD_CATEGORY_SCORES_SQL, ["key_word", "cid"]),
    ("rollup", X.QUERY_CATEGORY_ROLLUP_SQL, ["term_query", "level", "cate_id"]),
    ("leaf_intent", X.QUERY_LEAF_INTENT_SQL, ["term_query", "leaf_cate_id"]),
    ("top_leaf_categories", X.TOP_LEAF_CATEGORY_SQL, ["term_query"]),
]


@pytest.mark.parametrize("attr,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_plan_matches_sql(spark, request, which, attr, sql, key):
    folder = request.getfixturevalue(which)
    plan = DailyPlan(Inputs(spark, folder))
    assert_same(getattr(plan, attr), duck_frame(folder, sql), key)


def test_entropy_matches_sql(spark, mid_dir):
    got = Q.query_click_entropy(spark, mid_dir)
    assert_same(got, duck_frame(mid_dir, X.QUERY_CLICK_ENTROPY_SQL), ["term_query", "level"])


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_first_leaves_are_those_of_the_documents(spark, request, which):
    plan = DailyPlan(Inputs(spark, request.getfixturevalue(which)))
    documents = plan.documents.select("rowkey", top_leaf("cate_info").alias("top_leaf"))
    assert_same(grading.first_leaves(plan.rollup), documents.toPandas(), ["rowkey"])


def test_stored_tables_read_back_the_plan(spark, small_dir):
    plan = DailyPlan(Inputs(spark, small_dir))
    stored = Q.query_category_rollup(spark, small_dir)
    assert_same(stored, plan.rollup.toPandas(), ["term_query", "level", "cate_id"])
    features = Q.search_click_features(spark, small_dir)
    assert_same(features, plan.click_features.toPandas())


def test_rollup_laws(spark, mid_dir):
    from pyspark.sql import functions as F

    totals = (
        DailyPlan(Inputs(spark, mid_dir))
        .rollup.groupBy("term_query")
        .pivot("level", ["leaf", "cate2", "cate1"])
        .agg(F.sum("click_score"))
        .fillna(0.0)
        .collect()
    )
    for row in totals:
        assert row["leaf"] + 1e-9 >= row["cate2"]
        assert row["leaf"] + 1e-9 >= row["cate1"]
