"""Streaming jobs equal their batch counterparts, whatever the batches, and survive a restart."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_frame
from shelfmap.config import DEFAULT
from shelfmap.operators import events, sessions
from shelfmap.operators.scoring import CLICK_KEYS
from shelfmap.plans import queries as Q
from shelfmap.plans.build import DailyPlan
from shelfmap.plans.daily import DailyJobs, PROFILE_BACKUP
from shelfmap.plans.request_sql import CLICK_ATTRIBUTION_SQL, LATE_SESSIONS_SQL
from shelfmap.sources.store import Store
from shelfmap.sources.tables import Inputs, read_window
from shelfmap.streaming import jobs, request_jobs
from shelfmap.streaming.ledger import Ledger


def split_log(spark, folder, target, pieces=6, in_load_order=False, upto=None, table="search_log"):
    """Writes the log, or another dated table, as several files, one write per piece, so they arrive one by one."""
    log = Inputs(spark, folder).table(table)
    if in_load_order:
        days = sorted(r.pt for r in log.select("pt").distinct().collect())
        bounds = [days[i * len(days) // pieces] for i in range(pieces)] + [days[-1] + 1]
        parts = [log.where((F.col("pt") >= lo) & (F.col("pt") < hi)) for lo, hi in zip(bounds, bounds[1:])]
    else:
        parts = log.randomSplit([1.0] * pieces, seed=7)
    os.makedirs(os.path.join(target, table), exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        if os.path.exists(os.path.join(target, table, f"part-{i:03d}.parquet")):
            continue
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(target, f"_{table}{i}"))
        name = next(f for f in os.listdir(os.path.join(target, f"_{table}{i}")) if f.endswith(".parquet"))
        os.link(os.path.join(target, f"_{table}{i}", name), os.path.join(target, table, f"part-{i:03d}.parquet"))
        time.sleep(0.05)
    return target


@pytest.fixture(scope="module")
def split_dir(spark, mid_dir, tmp_path_factory):
    return split_log(spark, mid_dir, str(tmp_path_factory.mktemp("split")))


def test_click_counts(spark, mid_dir, split_dir, scratch_dir):
    got = jobs.keyword_click_counts(spark, split_dir, Ledger(spark, scratch_dir), DEFAULT, max_files=1)
    clicks = DailyPlan(Inputs(spark, mid_dir)).clicks
    want = clicks.groupBy("pt", "key_word").agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("raw_uid").alias("visitors"))
    assert_same(got, want.toPandas(), ["pt", "key_word"])


def test_click_features(spark, mid_dir, split_dir, scratch_dir):
    got = jobs.click_features(spark, split_dir, Ledger(spark, scratch_dir), DEFAULT, max_files=1)
    assert_same(got, DailyPlan(Inputs(spark, mid_dir)).click_features.toPandas())


def write_times(folder):
    """When each file below ``folder`` was written, without the markers that every write to a folder renews."""
    paths = [os.path.join(root, f) for root, _, files in os.walk(folder) for f in files if "_SUCCESS" not in f]
    return {path: os.stat(path).st_mtime_ns for path in paths}


def test_a_batch_writes_only_the_click_groups_it_touches(spark, mid_dir, tmp_path, scratch_dir):
    """After a new file, the stored groups are the old files as they were and one folder with the file's groups."""
    ledger = Ledger(spark, scratch_dir)
    folder = split_log(spark, mid_dir, str(tmp_path), pieces=6, upto=4)
    jobs.click_features(spark, folder, ledger, DEFAULT, max_files=2)
    groups = ledger.path("click_groups")
    stored = write_times(groups)
    folders = set(os.listdir(groups))
    split_log(spark, mid_dir, str(tmp_path), pieces=6, upto=5)
    jobs.click_features(spark, folder, ledger, DEFAULT, max_files=2)
    now = write_times(groups)
    assert {f: now[f] for f in stored} == stored
    (new,) = set(os.listdir(groups)) - folders
    written = spark.read.parquet(os.path.join(groups, new)).select(*CLICK_KEYS)
    log = spark.read.parquet(os.path.join(folder, "search_log", "part-004.parquet"))
    clicks = events.search_clicks(read_window(log, DEFAULT.window_start, DEFAULT.bizdate), DEFAULT).select(*CLICK_KEYS).distinct()
    assert written.count() == clicks.count() and written.exceptAll(clicks).isEmpty()


def test_item_scores(spark, mid_dir, split_dir, scratch_dir):
    got = jobs.keyword_item_scores(spark, split_dir, Ledger(spark, scratch_dir), DEFAULT, max_files=1)
    assert_same(got, DailyPlan(Inputs(spark, mid_dir)).keyword_item_scores.toPandas(), ["key_word", "item_id"])


def test_impressions_and_first_keywords(spark, mid_dir, split_dir, scratch_dir):
    plan = DailyPlan(Inputs(spark, mid_dir))
    got = jobs.keyword_impressions(spark, split_dir, Ledger(spark, os.path.join(scratch_dir, "a")), DEFAULT, max_files=2)
    assert_same(got, plan.keyword_impressions.toPandas(), ["pt", "key_word"])
    firsts = jobs.new_keywords(spark, split_dir, Ledger(spark, os.path.join(scratch_dir, "b")), DEFAULT, max_files=1)
    want = plan.impressions.groupBy("key_word").agg(
        F.min("pt").alias("first_pt"), F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("show_pv")
    )
    assert_same(firsts, want.toPandas(), ["key_word"])


def test_sessions_in_load_order(spark, mid_dir, tmp_path, scratch_dir):
    ordered = split_log(spark, mid_dir, str(tmp_path), pieces=8, in_load_order=True)
    got = jobs.search_sessions(spark, ordered, Ledger(spark, scratch_dir), DEFAULT, max_files=1)
    assert_same(got, Q.visitor_search_sessions(spark, mid_dir).toPandas(), ["raw_uid", "session_start"])


def test_restart_neither_loses_nor_double_counts(spark, mid_dir, tmp_path, scratch_dir):
    half = split_log(spark, mid_dir, str(tmp_path), pieces=6, upto=3)
    ledger = Ledger(spark, scratch_dir)
    jobs.keyword_click_counts(spark, half, ledger, DEFAULT, max_files=1)
    split_log(spark, mid_dir, str(tmp_path), pieces=6)
    got = jobs.keyword_click_counts(spark, half, ledger, DEFAULT, max_files=1)
    again = jobs.keyword_click_counts(spark, half, ledger, DEFAULT, max_files=1)
    clicks = DailyPlan(Inputs(spark, mid_dir)).clicks
    want = clicks.groupBy("pt", "key_word").agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("raw_uid").alias("visitors")).toPandas()
    assert_same(got, want, ["pt", "key_word"])
    assert_same(again, want, ["pt", "key_word"])


def test_resumed_sessions_equal_one_run(spark, mid_dir, tmp_path, scratch_dir):
    """A stop in the middle leaves sessions open that later and late events extend."""
    half = split_log(spark, mid_dir, str(tmp_path), pieces=4, in_load_order=True, upto=2)
    ledger = Ledger(spark, scratch_dir)
    early = jobs.search_sessions(spark, half, ledger, DEFAULT, max_files=1, finished=False).toPandas()
    split_log(spark, mid_dir, str(tmp_path), pieces=4, in_load_order=True)
    got = jobs.search_sessions(spark, half, ledger, DEFAULT, max_files=1)
    want = Q.visitor_search_sessions(spark, mid_dir).toPandas()
    assert_same(got, want, ["raw_uid", "session_start"])
    # Sessions out of reach of late events were emitted before the stop, also of visitors who never return.
    last_seen = want.groupby("raw_uid")["session_end"].max()
    reach = early["session_end"].max()
    gone = last_seen[last_seen < reach].index
    assert len(gone) and set(gone) <= set(early["raw_uid"])


def test_late_sessions_resume_in_uneven_batches(spark, mid_dir, tmp_path, scratch_dir):
    """Searches come in more files than actions, so that one stream runs ahead of the other."""
    def deal(share):
        for table, pieces in (("search_request", 6), ("search_action", 2)):
            split_log(spark, mid_dir, str(tmp_path), pieces, in_load_order=True, upto=int(pieces * share), table=table)

    ledger = Ledger(spark, scratch_dir)
    deal(0.5)
    request_jobs.late_sessions(spark, str(tmp_path), ledger, max_files=1, finished=False)
    deal(1)
    got = request_jobs.late_sessions(spark, str(tmp_path), ledger, max_files=1)
    assert_same(got, duck_frame(mid_dir, LATE_SESSIONS_SQL), ["visitor_id", "session_start"])


def test_late_searches_correct_their_actions(spark, mid_dir, tmp_path, scratch_dir):
    """Actions come first; a second round joins the open ones alone and leaves what is matched as it is."""
    ledger = Ledger(spark, scratch_dir)
    split_log(spark, mid_dir, str(tmp_path), 3, upto=0, table="search_request")
    inputs = Inputs(spark, mid_dir)
    inputs.table("search_request").limit(0).coalesce(1).write.parquet(str(tmp_path / "search_request" / "none"))
    os.link(next((tmp_path / "search_request" / "none").glob("*.parquet")), tmp_path / "search_request" / "part-none.parquet")
    split_log(spark, mid_dir, str(tmp_path), 4, upto=3, table="search_action")
    early = request_jobs.click_attribution(spark, str(tmp_path), ledger, max_files=1)
    assert early.count() > 0 and early.where("matched").isEmpty()
    split_log(spark, mid_dir, str(tmp_path), 3, upto=2, table="search_request")
    request_jobs.click_attribution(spark, str(tmp_path), ledger, max_files=1)
    matched = ledger.read_batch("attributed", 1)
    assert matched.count() > 0
    split_log(spark, mid_dir, str(tmp_path), 3, table="search_request")
    split_log(spark, mid_dir, str(tmp_path), 4, table="search_action")
    for _ in range(2):
        got = request_jobs.click_attribution(spark, str(tmp_path), ledger, max_files=2)
        assert_same(got, duck_frame(mid_dir, CLICK_ATTRIBUTION_SQL))
    assert ledger.last_batch("rounds") == 2
    # What the second round matched is not joined again in the third.
    repeated = ledger.read_batch("attributed", 2).intersectAll(matched)
    assert repeated.isEmpty() or repeated.count() < 0.05 * matched.count()


def test_replayed_upserts_change_nothing(spark, small_dir, tmp_path, scratch_dir):
    store = Store(spark, str(tmp_path / "store"))
    day_jobs = DailyJobs(spark, Inputs(spark, small_dir), store, DEFAULT)
    day_jobs.publish_profiles()
    published = store.read(PROFILE_BACKUP).where(F.col("pt") == DEFAULT.bizdate).select("rowkey", "cate_info")
    feed = str(tmp_path / "feed")
    for i, part in enumerate(published.randomSplit([1.0, 1.0, 1.0], seed=3) + [published]):
        part.write.mode("append").parquet(feed)
        time.sleep(0.05)
    got = jobs.profile_upserts(spark, feed, day_jobs.inputs.served_profiles, Ledger(spark, scratch_dir), DEFAULT.bizdate, max_files=1)
    assert_same(got, day_jobs.served_state().toPandas(), ["rowkey"])


def test_slot_sessions_match_event_windows(spark, mid_dir):
    rows = events.with_search_fields(DailyPlan(Inputs(spark, mid_dir)).log_window)
    found = sessions.search_events(rows)
    got = sessions.sessions_from_events(found).toPandas()
    assert (got["session_end"] >= got["session_start"]).all()
    ordered = got.sort_values(["raw_uid", "session_start"])
    gaps = ordered.groupby("raw_uid")["session_start"].shift(-1) - ordered["session_end"]
    assert (gaps.dropna() > sessions.SESSION_GAP_MS).all()
