"""The stored daily chain: text export, backfill, reruns and resumed runs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_frame
from shelfmap.config import DEFAULT, RunConfig
from shelfmap.operators import grading, serving
from shelfmap.plans import daily
from shelfmap.plans.build import DailyPlan
from shelfmap.plans.daily import DailyJobs
from shelfmap.plans.expected_sql import SERVED_RESTORE_SQL
from shelfmap.sources.store import Store
from shelfmap.sources.tables import Inputs


def jobs_in(spark, folder, root, config=DEFAULT):
    return DailyJobs(spark, Inputs(spark, folder), Store(spark, root), config)


def test_dictionary_rows_and_weights(spark, small_dir, scratch_dir):
    job = jobs_in(spark, small_dir, scratch_dir)
    rows = job.query_dictionary().collect()
    assert rows and {r.raw_type for r in rows} == {"1"} and {r.raw_info for r in rows} == {"1"}
    assert all(DEFAULT.window_start <= r.pt <= DEFAULT.bizdate for r in rows)
    for r in rows:
        weights = json.loads(r.tw_query)
        assert r.tw_query
        if r.term_query:
            assert set(weights) == set(r.term_query.split(" "))
            assert sum(weights.values()) == pytest.approx(1.0, abs=1e-5)
    assert len({(r.pt, r.raw_query) for r in rows}) == len(rows)
    for table in (job.title_dictionary(), job.category_dictionary(), job.brand_dictionary()):
        assert table.where((F.col("pt") <= DEFAULT.expiry_cutoff)).count() == 0
        assert table.where(F.col(table.columns[-1]) == "").count() == 0


def test_backfill_builds_only_missing_days(spark, small_dir, scratch_dir):
    early = RunConfig(bizdate=20261128)
    first = jobs_in(spark, small_dir, scratch_dir, early)
    before = first.query_dictionary().where(F.col("pt") == 20261128).toPandas()
    later = jobs_in(spark, small_dir, scratch_dir)
    built = later.store.missing_days(daily.QUERY_DICTIONARY, DEFAULT.window_days_list())
    assert built == [20261129, 20261130]
    after = later.query_dictionary()
    assert_same(after.where(F.col("pt") == 20261128), before, ["pt", "raw_query"])
    clean = jobs_in(spark, small_dir, scratch_dir + "-clean").query_dictionary()
    assert_same(after, clean.toPandas(), ["pt", "raw_query"])


def test_a_stopped_run_goes_on_at_the_first_unfinished_step(spark, small_dir, scratch_dir, monkeypatch):
    clean = jobs_in(spark, small_dir, scratch_dir + "/clean")
    want = {r.table_name: r.rows for r in clean.run_all().collect()}
    root = scratch_dir + "/stopped"
    # An earlier day's run left its dictionary days.
    jobs_in(spark, small_dir, root, RunConfig(bizdate=20261127)).query_dictionary()
    stopped = jobs_in(spark, small_dir, root)
    with monkeypatch.context() as broken:
        broken.setattr(grading, "category_documents", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stopped.run_all()
    written = lambda: {t: os.stat(os.path.join(root, t, "_SUCCESS")).st_mtime_ns for t in (daily.KEPT_CLICKS, daily.CLICK_FEATURES, daily.TREE, daily.LEAF_SCORES)}
    before = written()
    resumed = jobs_in(spark, small_dir, root)
    assert {r.table_name: r.rows for r in resumed.run_all().collect()} == want
    assert written() == before
    assert_same(resumed.served_state(), clean.served_state().toPandas(), ["rowkey"])
    assert_same(resumed.stored_rollup(), clean.stored_rollup().toPandas(), ["term_query", "level", "cate_id"])
    # After a complete run, the next one computes the day again.
    again = jobs_in(spark, small_dir, root)
    assert {r.table_name: r.rows for r in again.run_all().collect()} == want
    assert not set(written().items()) & set(before.items())
    assert_same(again.served_state(), clean.served_state().toPandas(), ["rowkey"])


def test_published_documents_hold_the_graded_rows(spark, small_dir, scratch_dir):
    job = jobs_in(spark, small_dir, scratch_dir)
    docs = {r.rowkey: json.loads(r.cate_info) for r in job.publish_profiles().collect()}
    plan = DailyPlan(Inputs(spark, small_dir))
    graded = plan.graded.withColumn("rowkey", F.base64(F.encode("term_query", "UTF-8"))).toPandas()
    assert set(docs) == set(graded["rowkey"])
    for (rowkey, level), rows in graded.groupby(["rowkey", "level"]):
        entries = docs[rowkey][{"leaf": "leaf_cate", "cate2": "cate2", "cate1": "cate1"}[level]]
        rows = rows.sort_values("rank")
        assert [e["id"] for e in entries] == [str(x) for x in rows["cate_id"]]
        assert [e["cat_lv"] for e in entries] == list(rows["cat_lv"])
        assert [e["wt_clk"] for e in entries] == pytest.approx(list(rows["wt_clk"]))
    for doc in docs.values():
        assert list(doc) == ["leaf_cate", "cate2", "cate1"]


def test_packed_profile_lists(spark, small_dir):
    from decimal import ROUND_HALF_UP, Decimal

    plan = DailyPlan(Inputs(spark, small_dir))
    rollup = plan.rollup.toPandas()
    profile = {r.term_query: r for r in plan.profile.collect()}
    assert set(profile) == set(rollup.loc[rollup.level == "leaf", "term_query"])
    column = {"leaf": "leaf_cate_score", "cate2": "cate2_score", "cate1": "cate1_score"}
    for (query, level), rows in rollup.groupby(["term_query", "level"]):
        rows = rows.sort_values(["click_score", "cate_id"], ascending=[False, True])
        text = ",".join(
            ":".join(
                [str(r.cate_id)] + ([r.cate_name] if r.cate_name is not None else [])
                + [str(Decimal(repr(r.click_score)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))]
            )
            for r in rows.itertuples()
        )
        assert getattr(profile[query], column[level]) == text


def test_served_state_carries_over_to_the_next_day(spark, small_dir, scratch_dir):
    first = jobs_in(spark, small_dir, scratch_dir)
    first.publish_profiles()
    state = first.served_state().toPandas()
    nxt = jobs_in(spark, small_dir, scratch_dir, RunConfig(bizdate=20261201))
    published = nxt.publish_profiles().toPandas()
    after = nxt.served_state().toPandas().set_index("rowkey")
    for row in state.itertuples():
        if row.rowkey not in set(published["rowkey"]):
            assert after.loc[row.rowkey, "cate_info"] == row.cate_info
    assert set(after.index) == set(state["rowkey"]) | set(published["rowkey"])
    assert_same(first.served_state(), state, ["rowkey"])


def test_days_without_searches_are_built_as_empty(spark, small_dir, scratch_dir):
    """The log holds no rows of the year before, so neither the first nor the second run finds any."""
    store = Store(spark, scratch_dir)
    for day in (20250101, 20250102):
        config = RunConfig(bizdate=day)
        assert DailyJobs(spark, Inputs(spark, small_dir), store, config).query_dictionary().isEmpty()
        assert store.missing_days("query_dictionary", config.window_days_list()) == []


def test_a_large_day_is_written_by_several_tasks(spark, scratch_dir):
    store = Store(spark, scratch_dir)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("uuid() AS text", "if(id < 190000, 20260101, 20260102) AS pt")
        store.replace_days(rows, "days")
    finally:
        spark.conf.set(size, before)
    files = store.read("days").where("pt = 20260101").select("_metadata.file_path").distinct().count()
    assert files > 1 and store.read("days").count() == 200_000


def test_expired_days_are_gone_for_every_reader(spark, scratch_dir):
    """Also for a session whose catalogue starts empty; their files stay, and an old day can be run again."""
    store = Store(spark, scratch_dir + "/scores")
    days = [20261124, 20261125, 20261126, 20261130]
    for day in days:
        store.replace_partition(spark.range(day % 100), "scores", day)
    store.expire("scores", DEFAULT.scores_expired_through)
    listed = lambda s: {r.pt for r in spark.table(s.name("scores")).select("pt").distinct().collect()}
    # Scores live five days: the day exactly five days before the run day stays.
    assert listed(store) == {20261125, 20261126, 20261130}
    store.replace_partition(spark.range(3), "scores", 20261124)
    store.replace_partition(spark.range(7), "scores", 20261130)
    assert store.table("scores").where("pt = 20261130").count() == 7
    assert listed(store) == {20261125, 20261126, 20261130}
    elsewhere = Store(spark, store.root, database="another_catalogue")
    assert {r.pt for r in elsewhere.table("scores").select("pt").distinct().collect()} == {20261125, 20261126, 20261130}
    assert store.days("scores") == days and store.read_day("scores", 20261124).count() == 3


def test_restored_profiles(spark, request, scratch_dir):
    for which in ("small_dir", "odd_dir"):
        folder = request.getfixturevalue(which)
        job = jobs_in(spark, folder, f"{scratch_dir}/{which}")
        want = duck_frame(folder, SERVED_RESTORE_SQL)
        assert_same(job.restore_served(20261125), want, ["rowkey"])
        assert_same(job.restore_served(20261125), want, ["rowkey"])


def test_a_faulty_publish_is_undone(spark, small_dir, scratch_dir):
    job = jobs_in(spark, small_dir, scratch_dir)
    job.publish_profiles()
    restored = job.restore_served(20261125).toPandas()
    assert restored["pt"].max() < 20261125
    assert len(restored) < job.served.table.state(serving.turn_of(20261130)).count()
    # The next publish works on the restored table.
    job.served.upsert(spark.createDataFrame([("new", "{}")], "rowkey string, cate_info string"), 20261201)
    assert job.served.state(20261201).count() == len(restored) + 1
