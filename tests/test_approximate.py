"""Approximate queries against exact answers computed by DuckDB or plain Python."""

from __future__ import annotations

import collections

import pandas as pd

from compare import duck_frame
from shelfmap.plans import expected_sql as X
from shelfmap.plans import queries as Q


def test_visitor_estimates_within_bounds(spark, mid_dir):
    est = Q.approx_keyword_visitors(spark, mid_dir).toPandas().set_index("key_word")["visitors_est"]
    exact_sql = X._with(X._LOG_WINDOW, X._IMPRESSIONS) + "\nSELECT key_word, count(DISTINCT raw_uid) AS n FROM impressions GROUP BY 1"
    exact = duck_frame(mid_dir, exact_sql).set_index("key_word")["n"]
    assert set(est.index) == set(exact.index)
    err = (est - exact.reindex(est.index)).abs()
    within5 = (err <= 0.05 * exact.reindex(est.index)).mean()
    assert within5 >= 0.95
    assert (err <= 0.15 * exact.reindex(est.index)).all()


def test_heavy_hitters_meet_the_bounds(spark, mid_dir):
    got = Q.approx_top_keywords(spark, mid_dir).toPandas().set_index("key_word")["rows_est"]
    sql = X._with(X._LOG_WINDOW) + "\nSELECT key_word, count(*) AS n, (SELECT count(*) FROM log_window) AS total FROM log_window WHERE key_word IS NOT NULL AND key_word <> '' GROUP BY 1"
    exact = duck_frame(mid_dir, sql)
    total = int(exact["total"].iloc[0])
    counts = exact.set_index("key_word")["n"]
    must = set(counts[counts >= 0.01 * total].index)
    never = set(counts[counts < 0.005 * total].index)
    assert must <= set(got.index)
    assert not (set(got.index) & never)
    for word, value in got.items():
        assert abs(value - counts[word]) <= 0.001 * total


def test_quantiles_have_small_rank_error(spark, mid_dir):
    got = Q.approx_click_score_quantiles(spark, mid_dir).toPandas()
    sql = X._with(X._LOG_WINDOW, X._CLICKS, X._FEATURES, X._SCORES, X._TREE) + """
SELECT t.cate1_id, s.click_score FROM scores s
JOIN item i ON i.pt = 20261130 AND i.id > 0 AND i.cid > 0
  AND regexp_full_match(s.item_id, '[+-]?[0-9]+') AND TRY_CAST(s.item_id AS BIGINT) = i.id
JOIN tree t ON t.leaf_cate_id = i.cid"""
    values = duck_frame(mid_dir, sql)
    groups = {k: sorted(v["click_score"]) for k, v in values.groupby("cate1_id")}
    assert set(got["cate1_id"]) == set(groups)
    for row in got.itertuples():
        vals = groups[row.cate1_id]
        n = len(vals)
        # Spark and DuckDB sum scores in different orders, so equal values may differ in the last bits.
        le = sum(1 for v in vals if v <= row.value + 1e-9 * abs(row.value)) / n
        lt = sum(1 for v in vals if v < row.value - 1e-9 * abs(row.value)) / n
        assert lt - 0.01 <= row.q <= le + 0.01


def _item_sets(folder):
    sql = X.KEYWORD_ITEM_SCORES_SQL
    rows = duck_frame(folder, sql)
    sets = collections.defaultdict(set)
    for kw, item in zip(rows["key_word"], rows["item_id"]):
        sets[kw].add(item)
    return {k: v for k, v in sets.items() if len(v) >= 5}


def _check_pairs(got: pd.DataFrame, sets: dict) -> None:
    reported = {(a, b): j for a, b, j in got[["key_word_a", "key_word_b", "jaccard_est"]].itertuples(index=False)}
    words = sorted(sets)
    for i, a in enumerate(words):
        for b in words[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.7:
                assert (a, b) in reported, (a, b, j)
            if (a, b) in reported:
                assert j >= 0.3 and abs(reported[(a, b)] - j) <= 0.1


def test_similar_pairs_against_all_pairs(spark, mid_dir):
    _check_pairs(Q.approx_query_similarity(spark, mid_dir).toPandas(), _item_sets(mid_dir))


def test_similar_pairs_on_built_sets(spark):
    from shelfmap.operators.sketches import similar_pairs

    rows = []
    base = [f"i{n}" for n in range(10)]
    for n, word in enumerate(["a", "b", "c", "d"]):
        rows += [(word, x) for x in base[: 10 - n]]
    rows += [("e", f"z{n}") for n in range(6)] + [("f", f"z{n}") for n in range(3, 9)]
    sets = collections.defaultdict(set)
    for k, v in rows:
        sets[k].add(v)
    df = spark.createDataFrame(rows, "key_word string, item_id string")
    _check_pairs(similar_pairs(df).toPandas(), {k: v for k, v in sets.items() if len(v) >= 5})


def test_keywords_with_equal_sets_are_compared_once(spark):
    """Made-up keywords: many share one set of items, which overlaps with that of two others."""
    from shelfmap.operators.sketches import similar_pairs

    rows = [(f"same{n:03d}", f"i{k}") for n in range(200) for k in range(10)]
    rows += [(word, f"i{k}") for word in ("a", "z") for k in range(9)]
    got = {tuple(r) for r in similar_pairs(spark.createDataFrame(rows, "key_word string, item_id string")).collect()}
    same = [f"same{n:03d}" for n in range(200)]
    want = {(x, y, 1.0) for x in same for y in same if x < y} | {("a", "z", 1.0)} | {("a", x, 0.9) for x in same} | {(x, "z", 0.9) for x in same}
    assert got == want
