"""Small hand-built inputs with the values the definitions give."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmap.config import DEFAULT, RunConfig
from shelfmap.functions.columns import encode_row_key, is_plain_int, plain_decimal, supported_client, time_decay
from shelfmap.functions.text import segment_terms
from shelfmap.operators import brands, events, grading, requests, sampling, scoring, serving, taxonomy
from shelfmap.sources.key_value import KeyValueTable
from shelfmap.sources.tsv import parse_tsv

DAY = 86_400_000


def test_decay_curve(spark):
    as_of = DEFAULT.as_of
    ages = [0, 30, 45, 90, 135, 180, -1, 200]
    df = spark.createDataFrame([(as_of - a * DAY,) for a in ages], "ts long")
    got = [r[0] for r in df.select(time_decay("ts")).collect()]
    want = [0.99, 0.955358, 0.908675, 0.5, 0.091325, 0.01, 0.99, 0.01]
    assert got == pytest.approx(want, abs=1e-6)


def test_decay_never_rises_with_age(spark):
    df = spark.range(0, 200).select((F.lit(DEFAULT.as_of) - F.col("id") * DAY).alias("ts"))
    got = [r[0] for r in df.orderBy("ts", ascending=False).select(time_decay("ts")).collect()]
    assert all(a >= b for a, b in zip(got, got[1:]))


def test_scores_with_last_click_bonus_and_day_count(spark):
    config = RunConfig(as_of_ms=DEFAULT.as_of - DAY // 2)
    t = config.as_of
    clicks = spark.createDataFrame(
        [
            (20261130, "milk", "1", "u1", t - 90 * DAY),
            (20261130, "milk", "1", "u2", t),
            (20261130, "milk", "2", "u2", t + 1),
        ],
        "pt long, key_word string, item_id string, raw_uid string, ts long",
    )
    scores = {(r.key_word, r.item_id): r.click_score for r in scoring.keyword_item_scores(clicks, config).collect()}
    assert scores[("milk", "1")] == pytest.approx(39.9)
    assert scores[("milk", "2")] == pytest.approx(59.4)
    item = spark.createDataFrame([(1, 11), (2, 12)], "id long, cid long")
    dictionary = spark.createDataFrame(
        [(20261129, "milk", "milk"), (20261130, "milk", "milk")], "pt long, raw_query string, term_query string"
    )
    by_cid = {
        r.cid: r.click_score
        for r in scoring.keyword_category_scores(scoring.keyword_item_scores(clicks, config), item, dictionary, config).collect()
    }
    assert by_cid == pytest.approx({11: 79.8, 12: 118.8})
    once = RunConfig(as_of_ms=config.as_of, dictionary_days="once")
    by_cid = {
        r.cid: r.click_score
        for r in scoring.keyword_category_scores(scoring.keyword_item_scores(clicks, once), item, dictionary, once).collect()
    }
    assert by_cid == pytest.approx({11: 39.9, 12: 59.4})


def test_tied_last_clicks_both_get_the_bonus(spark):
    t = DEFAULT.as_of
    clicks = spark.createDataFrame(
        [(1, "k", "1", "u", t), (1, "k", "2", "u", t)], "pt long, key_word string, item_id string, raw_uid string, ts long"
    )
    got = sorted(r.click_score for r in scoring.keyword_item_scores(clicks).collect())
    assert got == pytest.approx([59.4, 59.4])


def test_junk_item_ids_drop_without_error(spark):
    scores = spark.createDataFrame(
        [("k", "abc", 1.0), ("k", "12.0", 1.0), ("k", " 12", 1.0), ("k", "+12", 2.0), ("k", "12", 3.0)],
        "key_word string, item_id string, click_score double",
    )
    item = spark.createDataFrame([(12, 5)], "id long, cid long")
    dictionary = spark.createDataFrame([(1, "k", "k")], "pt long, raw_query string, term_query string")
    rows = scoring.keyword_category_scores(scores, item, dictionary).collect()
    assert [(r.cid, r.click_score) for r in rows] == [(5, 5.0)]


ENTROPY_CASES = [
    ([50], ["A"], 1, "Y"),
    ([999, 1], ["A", "A"], 2, "N"),
    ([60, 30, 10], ["A", "A", "A"], 3, "N"),
    ([10, 10, 10], ["A", "A", "A"], 3, "N"),
    ([90, 5, 3, 2], ["A", "A", "B", "C"], 2, "N"),
    ([80, 10, 5, 3, 2], ["A", "A", "A", "B", "C"], 3, "N"),
    ([4, 1, 1, 1, 1], ["A", "A", "A", "A", "C"], 4, "N"),
]


@pytest.mark.parametrize("scores,grades,top_n,peak", ENTROPY_CASES)
def test_entropy_grades(spark, scores, grades, top_n, peak):
    rows = [("q", "leaf", i + 1, "n", float(s)) for i, s in enumerate(scores)]
    rollup = spark.createDataFrame(rows, "term_query string, level string, cate_id long, cate_name string, click_score double")
    cands = grading.select_candidates(rollup)
    graded = grading.grade_by_entropy(cands).orderBy("rank").collect()
    assert [r.cat_lv for r in graded] == grades
    assert {r.is_peak for r in graded} == {peak}
    stats = grading.entropy_stats(cands).first()
    assert stats.top_n == top_n
    assert 0 <= stats.entropy <= math.log2(len(scores)) + 1e-12
    if len(set(scores)) == 1:
        assert all(r.nm_wt_clk == 1.0 for r in graded)


def test_twenty_equal_scores_keep_fifteen_lowest_ids(spark):
    rows = [("q", "leaf", i, "n", 7.0) for i in range(20, 0, -1)]
    rollup = spark.createDataFrame(rows, "term_query string, level string, cate_id long, cate_name string, click_score double")
    graded = grading.grade_by_entropy(grading.select_candidates(rollup)).collect()
    assert sorted(r.cate_id for r in graded) == list(range(1, 16))
    assert all(r.cat_lv == "A" for r in graded)


THRESHOLD_CASES = [
    ([70, 20, 10], ["A", "C", "C"], ["Y", "N", "N"]),
    ([55, 45], ["A", "B"], ["N", "N"]),
    ([45, 44, 11], ["A", "A", "C"], ["N", "N", "N"]),
    ([1, 1, 1, 1, 1, 100], ["A"] * 5, ["N"] * 5),
]


@pytest.mark.parametrize("scores,grades,peaks", THRESHOLD_CASES)
def test_threshold_grades(spark, scores, grades, peaks):
    packed = ",".join(f"{i + 1}:c{i + 1}:{s}" for i, s in enumerate(scores))
    profile = spark.createDataFrame([("q", packed, None, "")], "term_query string, leaf_cate_score string, cate2_score string, cate1_score string")
    rows = grading.grade_by_threshold(profile).orderBy("level", "rank").collect()
    assert [r.cat_lv for r in rows] == grades
    assert [r.is_peak for r in rows] == peaks


def test_parse_ranked_list_drops_malformed_entries(spark):
    df = spark.createDataFrame([("1:a:2.5,2:b:c:3,3:4, 4:d:x ",), (None,), ("NULL",)], "s string")
    got = [r[0] for r in df.select(grading.parse_ranked_list(F.col("s"))).collect()]
    assert [(e.id, e.name, e.wt_clk) for e in got[0]] == [("1", "a", 2.5)]
    assert got[1] == [] and got[2] == []


def test_segmentation_and_row_keys(spark):
    df = spark.createDataFrame([("Red奶粉 3段",), ("奶粉",), ("x" * 58,), ("Acme/ACME//Zed ",)], "t string")
    rows = df.select(segment_terms("t").alias("s"), encode_row_key("t").alias("k")).collect()
    assert rows[0].s == "red 奶 粉 3 段"
    assert rows[1].k == "5aW257KJ"
    assert "\n" not in rows[2].k and "\r" not in rows[2].k
    assert rows[3].s == "acme acme zed"


def test_client_gate_compares_text(spark):
    df = spark.createDataFrame([("android", "4.0"), ("ios", "4.0"), ("android", "10.0"), (None, "9"), ("ios", None)], "os string, version string")
    assert [r[0] for r in df.select(supported_client()).collect()] == [False, True, False, False, False]


def test_empty_first_keyword_hides_later_key(spark):
    rows = [
        (20261130, 1, "event_click", "ios", "4.0", "a", "b", "c", "d", {"keyword": " ", "key_word": "milk", "page": "搜索结果页", "item_id": "1"}),
        (20261130, 2, "event_click", "ios", "4.0", "a", "b", "c", "d", {"key_word": "milk", "page": "搜索结果页", "item_id": "1"}),
    ]
    schema = "pt long, ts long, event_type string, os string, version string, imei string, imsi string, device_id string, userid string, kv map<string,string>"
    clicks = events.search_clicks(spark.createDataFrame(rows, schema)).collect()
    assert [r.ts for r in clicks] == [2]


def test_surfaces_and_suffixes(spark):
    schema = "pt long, ts long, event_type string, os string, version string, imei string, imsi string, device_id string, userid string, kv map<string,string>"
    base = ("ios", "4.0", "a", "b", "c", "d")
    surfaces = [
        {"page": "搜索结果页"},
        {"name": "搜索结果页_商品list_点击"},
        {"e_name": "分类搜索结果页_商品list_点击"},
        {"e_name": "搜索结果页_零结果_推荐商品list_点击"},
        {"e_name": "搜索无结果页_推荐商品list_点击"},
        {"e_name": "搜索结果页_少结果_推荐商品list_点击"},
        {"e_name": "搜索结果页_商品list_曝光"},
    ]
    rows = [(1, i, "event_click", *base, {**s, "keyword": "k", "item_id": "1"}) for i, s in enumerate(surfaces)]
    kept = sorted(r.ts for r in events.search_clicks(spark.createDataFrame(rows, schema)).collect())
    assert kept == [0, 1, 2, 3, 4, 5]


def test_tree_edge_cases(spark):
    rows = [
        (1, "one", 1, None), (2, "two", 1, 0), (20, "twenty", 2, 2), (200, None, 3, 20), (2000, "deep", 4, 200),
        (9, "lost", 2, 99),
    ]
    cat = spark.createDataFrame(rows, "id long, name string, cate_type int, parent_id long")
    tree = {r.leaf_cate_id: r for r in taxonomy.flatten_categories(cat).collect()}
    assert sorted(tree) == [1, 200]
    assert (tree[1].cate2_id, tree[1].cate2_name, tree[1].cate3_id, tree[1].cate3_name) == (0, "-1", 0, "-1")
    assert tree[200].leaf_cate_name == "twenty" and tree[200].cate3_name == "-1"


def test_tree_depth_flags_orphans_and_cycles(spark):
    rows = [(1, 0, 1), (2, 1, 2), (3, 2, 3), (4, 3, 4), (7, 99, 2), (8, 7, 3), (5, 6, 1), (6, 5, 1)]
    cat = spark.createDataFrame(rows, "id long, parent_id long, cate_type int")
    got = {r.id: (r.status, r.root_id, r.depth) for r in taxonomy.tree_depth(cat).collect()}
    assert got[1] == ("ok", 1, 1) and got[4] == ("ok", 1, 4)
    assert got[7][0] == "orphan" and got[8] == ("orphan", None, None)
    assert got[5][0] == "cycle" and got[6][0] == "cycle"


def test_brand_aliases_keep_spaces(spark):
    brand = spark.createDataFrame([(1, "Acme/ACME//Zed ")], "id long, name string")
    assert sorted(r.brand_name for r in brands.brand_aliases(brand).collect()) == ["acme", "zed "]


def test_five_field_lines_only(spark):
    lines = spark.createDataFrame([("a\tb\tc\td",), ("a\tb\tc\td\te",), ("a\tb\tc\td\te\tf",), ("a\tb\t\t\t",)], "value string")
    got = parse_tsv(lines, ["f1", "f2", "f3", "f4", "f5"]).collect()
    assert [tuple(r) for r in got] == [("a", "b", "c", "d", "e"), ("a", "b", "", "", "")]


def test_sample_takes_ranks_seven_and_seventeen(spark):
    strength = spark.createDataFrame([(f"q{i:02d}", float(i)) for i in range(1, 26)], "term_query string, sum_click_score double")
    rows = sampling.sample_queries(strength).collect()
    assert sorted(r.term_query for r in rows) == ["q07", "q17"]
    row = sampling.sample_row(sampling.sample_queries(strength)).first()
    assert (row.rowkey, row.query_info) == ("random_id", "q07,q17")
    empty = sampling.sample_row(sampling.sample_queries(strength.limit(0))).collect()
    assert [(r.rowkey, r.query_info) for r in empty] == [("random_id", "")]


def test_upsert_keeps_absent_keys(spark, scratch_dir):
    served = spark.createDataFrame(
        [("a", "old-a", 20261129, "2026-11-29 01:00:00"), ("b", "old-b", 20261129, "2026-11-29 01:00:00"), ("c", None, 20261129, "2026-11-29 02:00:00")],
        "rowkey string, cate_info string, pt long, write_ts string",
    ).withColumn("write_ts", F.to_timestamp("write_ts"))
    today = spark.createDataFrame([("b", "new-b")], "rowkey string, cate_info string")
    table = serving.ServedTable(KeyValueTable(spark, scratch_dir, ("rowkey",)), served)
    for _ in range(2):
        table.upsert(today, 20261130)
        got = {r.rowkey: (r.cate_info, r.pt) for r in table.state(20261130).collect()}
        assert got == {"a": ("old-a", 20261129), "b": ("new-b", 20261130)}


def test_plain_decimal_has_no_exponent(spark):
    df = spark.createDataFrame([(1e7,), (0.00015,), (2.5,)], T.StructType([T.StructField("x", T.DoubleType())]))
    assert [r[0] for r in df.select(plain_decimal("x")).collect()] == ["10000000.0000", "0.0002", "2.5000"]


def test_document_for_root_only_query_has_empty_levels(spark):
    import json

    graded = spark.createDataFrame(
        [("q", "leaf", 1, 5, "root", 3.0, 1.0, "A", "Y")],
        "term_query string, level string, rank int, cate_id long, cate_name string, wt_clk double, nm_wt_clk double, cat_lv string, is_peak string",
    )
    docs = grading.category_documents(graded, graded.select("term_query")).first()
    doc = json.loads(docs.cate_info)
    assert doc["cate2"] == [] and doc["cate1"] == []
    assert doc["leaf_cate"][0]["id"] == "5"


def test_packed_entries_with_equal_printed_scores_order_by_id(spark):
    from shelfmap.operators import profiles

    rows = spark.createDataFrame(
        [("q", "leaf", 9, "b", 0.30000000000000004), ("q", "leaf", 2, "a", 0.3), ("q", "leaf", 5, "c", 1.0)],
        "term_query string, level string, cate_id long, cate_name string, click_score double",
    )
    assert profiles.query_profile(rows).first().leaf_cate_score == "5:c:1.0000,2:a:0.3000,9:b:0.3000"


def test_rare_report_share_needs_enough_tracked_keywords(spark):
    from shelfmap.operators import sketches

    words = spark.range(3000).selectExpr("CAST(id % 600 AS STRING) AS key_word")
    assert sketches.heavy_hitters(words, report_share=0.001).count() == 600
    with pytest.raises(ValueError):
        sketches.heavy_hitters(words, report_share=0.0001)


def test_items_of_one_large_visit_are_paired_in_many_groups(spark):
    """A made-up visitor clicks 60 items in one go, and again in another visit; others click few."""
    visit = lambda who, start, items: [(k, start + 1000 * k, "click", who, i) for k, i in enumerate(items)]
    rows = visit(1, 0, range(60)) + visit(1, 10_000_000, range(30, 80)) + visit(2, 0, [1, 2, 70]) + visit(3, 0, [2, 1, 90])
    # Exactly 30 minutes apart is one visit, a millisecond more is two.
    rows += [(0, 0, "click", 4, 200), (1, 1_800_000, "click", 4, 201), (2, 3_600_001, "click", 4, 202)]
    rows += [(0, 50_000_000, "click", 4, 200), (1, 50_000_001, "click", 4, 201), (1, 50_000_002, "click", 4, 202)]
    actions = spark.createDataFrame(rows, "request_id long, ts long, action string, visitor_id long, item_id long")
    whole, dealt = ({tuple(r) for r in requests.related_items(actions, block_items=n).collect()} for n in (1000, 7))
    assert whole == dealt
    pairs = {(r[0], r[2]): r[3] for r in whole}
    assert pairs[200, 201] == 2 and (200, 202) not in pairs and pairs[1, 2] == 3
    assert {r[0] for r in whole} == {1, 2, 200, 201} | set(range(30, 60)) | {r[2] for r in whole}
    groups = requests.pairs_within(requests.visited_items(actions), 7)
    assert groups.distinct().count() > 60 * 59 / 2


def test_long_numbers_are_plain_integer_text(spark):
    texts = spark.createDataFrame([("12345678901234567890",), ("-3",), ("3.0",), ("",)], "t string")
    assert [r[0] for r in texts.select(is_plain_int("t")).collect()] == [True, True, False, False]
