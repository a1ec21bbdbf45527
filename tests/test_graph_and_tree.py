"""Graph and tree walks against plain Python versions."""

from __future__ import annotations

import collections

import pandas as pd

from compare import duck_frame
from shelfmap.operators import graph
from shelfmap.plans import expected_sql as X
from shelfmap.plans import queries as Q


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_keyword_components_match_union_find(spark, mid_dir):
    clicks = duck_frame(mid_dir, X.SEARCH_CLICK_FEATURES_SQL)
    edges = {(("k", k), ("i", i)) for k, i in zip(clicks["key_word"], clicks["item_id"])}
    roots = _components(edges)
    members = collections.defaultdict(list)
    for node, root in roots.items():
        members[root].append(node)
    want = {}
    for nodes in members.values():
        words = sorted(n[1] for n in nodes if n[0] == "k")
        items = sum(1 for n in nodes if n[0] == "i")
        for w in words:
            want[w] = (words[0], len(words), items)
    got = {r.key_word: (r.component, r.keywords, r.items) for r in Q.query_item_components(spark, mid_dir).collect()}
    assert got == want


def test_tree_depth_matches_walk(spark, mid_dir):
    cat = duck_frame(mid_dir, "SELECT id, parent_id, cate_type FROM category WHERE pt = 20261130")
    parent = dict(zip(cat["id"], cat["parent_id"]))
    want = {}
    for node in parent:
        seen, cur, depth = set(), node, 1
        while True:
            p = parent[cur]
            if pd.isna(p) or p == 0:
                want[node] = ("ok", cur, depth)
                break
            if p not in parent:
                want[node] = ("orphan", None, None)
                break
            if p in seen or p == node:
                want[node] = ("cycle", None, None)
                break
            seen.add(cur)
            cur, depth = p, depth + 1
    got = {r.id: (r.status, r.root_id, r.depth) for r in Q.category_tree_depth(spark, mid_dir).collect()}
    assert got == want


def test_propagation_shares_are_distributions(spark, small_dir):
    rows = Q.click_graph_category_propagation(spark, small_dir).toPandas()
    sums = rows.groupby("key_word")["share"].sum()
    assert ((sums - 1.0).abs() < 1e-9).all()
    assert (rows.groupby("key_word")["rank"].min() == 1).all()


def test_tree_depth_matches_recursive_sql(spark, odd_dir):
    from compare import assert_same

    assert_same(Q.category_tree_depth(spark, odd_dir), duck_frame(odd_dir, X.CATEGORY_TREE_DEPTH_SQL), ["id"])


def test_keyword_without_scores_gets_its_neighbours_category(spark):
    """A made-up chain of keywords and items with a seed at one end."""
    scores = spark.createDataFrame([(f"w{k + d}", f"i{k}", 1.0) for k in range(4) for d in (0, 1)], "key_word string, item_id string, click_score double")
    seeds = spark.createDataFrame([("w0", 7, 1.0)], "key_word string, cate_id long, share double")
    rows = graph.propagate_categories(scores, seeds, tolerance=1e-6).collect()
    assert {(r["key_word"], r["cate_id"], round(r["share"], 9)) for r in rows} == {(f"w{k}", 7, 1.0) for k in range(5)}


def test_propagation_keeps_one_row_for_each_keyword(spark, monkeypatch):
    """A made-up chain of five keywords; the first has eight categories, which all others get."""
    scores = spark.createDataFrame([(f"w{k + d}", f"i{k}", 1.0) for k in range(4) for d in (0, 1)], "key_word string, item_id string, click_score double")
    seeds = spark.createDataFrame([("w0", k, (k + 1) / 36) for k in range(8)], "key_word string, cate_id long, share double")
    sizes, checkpoint = [], type(scores).checkpoint

    def counted(df, *args):
        result = checkpoint(df, *args)
        sizes.append(result.count())
        return result

    monkeypatch.setattr(type(scores), "checkpoint", counted)
    rows = graph.propagate_categories(scores, seeds).collect()
    assert {(r["key_word"], r["cate_id"], round(r["share"], 9), r["rank"]) for r in rows} == {
        (f"w{w}", k, round((k + 1) / 36, 9), 8 - k) for w in range(5) for k in range(8)
    }
    assert max(sizes) == 8


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {r["label"] for r in graph.connected_labels(edges).collect()} == {0}
