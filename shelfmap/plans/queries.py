"""Named queries: each takes a Spark session and an input folder and returns a DataFrame.

A query that stores tables runs its jobs into a fresh store under the
session's work folder (``spark.checkpoint.dir``, else the SQL warehouse) and
returns what it stored, read back.  The others return a lazy plan.  All use
the run day and constants of ``shelfmap.config.DEFAULT``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT
from shelfmap.functions.columns import search_keyword
from shelfmap.operators import (
    brands,
    events,
    grading,
    graph,
    learning,
    reports,
    scoring,
    serving,
    sessions,
    sketches,
    taxonomy,
    terms,
)
from shelfmap.plans.build import DailyPlan
from shelfmap.plans.daily import PROFILE_BACKUP, DailyJobs
from shelfmap.sources.store import ensure_checkpoint_dir, fresh_store, named_store
from shelfmap.sources.tables import INPUT_TABLES, Inputs
from shelfmap.streaming import jobs as stream_jobs
from shelfmap.streaming.ledger import Ledger

def plan_for(spark: SparkSession, folder: str) -> DailyPlan:
    return DailyPlan(Inputs(spark, folder), DEFAULT)


def jobs_for(spark: SparkSession, folder: str) -> DailyJobs:
    """Jobs of the run day into a fresh store.

    A job run on its own computes the query dictionary it scores with inside
    its plan; the whole chain (``daily_run_restart``) stores the dictionary
    first and scores from the stored days.
    """
    return DailyJobs(spark, Inputs(spark, folder), fresh_store(spark), DEFAULT, stored_dictionary_input=False)


# ---- the category-intent chain
def category_tree_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The run day's category tree, one row per path of at most three levels, stored whole."""
    return jobs_for(spark, folder).category_tree()


def search_click_features(spark: SparkSession, folder: str) -> DataFrame:
    """Kept search clicks of the window with repeat count, first time and the visitor's last time."""
    return jobs_for(spark, folder).click_features()


def search_click_features_day(spark: SparkSession, folder: str) -> DataFrame:
    """The one-day click features of the run day, without ``pt``."""
    return jobs_for(spark, folder).click_features_day()


def keyword_item_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Decayed click score per keyword and clicked item over the window."""
    return plan_for(spark, folder).keyword_item_scores


def keyword_category_score_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The run day's keyword-by-category scores, archived as that day's partition."""
    return jobs_for(spark, folder).keyword_category_scores()


def query_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Segmented-query scores at leaf, level 2 and level 1, stored as three tables."""
    return jobs_for(spark, folder).rollup()


def query_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each query's three packed ranked category lists, keyed by the query and its base64 form."""
    return jobs_for(spark, folder).query_profile()


def query_leaf_intent(spark: SparkSession, folder: str) -> DataFrame:
    """Which leaf categories each search query is about, graded by click entropy."""
    return plan_for(spark, folder).leaf_intent


def publish_category_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The day's JSON profile per query: backed up by day and upserted into the served table."""
    return jobs_for(spark, folder).publish_profiles()


def top_leaf_category_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per query, the ids of its grade-A leaf categories, best first."""
    return jobs_for(spark, folder).top_leaf_categories()


def query_click_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Click entropy and the grade-A count per query and level."""
    return grading.entropy_stats(plan_for(spark, folder).candidates)


def threshold_grade_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold grades of the first five entries of each packed list."""
    return grading.grade_by_threshold(plan_for(spark, folder).profile)


# ---- dictionaries
def query_term_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The dated query dictionary of the window, built for missing days through a text export."""
    return jobs_for(spark, folder).query_dictionary()


def title_term_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The product-title dictionary, one partition per snapshot day."""
    return jobs_for(spark, folder).title_dictionary()


def category_term_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The category-name dictionary of the run day."""
    return jobs_for(spark, folder).category_dictionary()


def brand_term_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The brand-name dictionary of the run day, whole names."""
    return jobs_for(spark, folder).brand_dictionary()


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per dictionary day and term: documents containing the term and documents that day."""
    return terms.term_document_frequency(plan_for(spark, folder).query_dictionary_terms)


def keyword_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily impressions and distinct visitors per keyword, stored one partition per day."""
    out = jobs_for(spark, folder).keyword_impressions()
    return out.select("pt", "key_word", "show_pv", "show_uv").orderBy("pt", F.col("show_pv").desc(), "key_word")


# ---- sample, brands, impressions and clicks of the day
def query_demo_sample(spark: SparkSession, folder: str) -> DataFrame:
    """One key-value row listing every tenth of the weakest queries."""
    return jobs_for(spark, folder).query_sample()


def brand_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Three packed category lists per brand alias, keyed by base64 alias."""
    return jobs_for(spark, folder).brand_profile()


def brand_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased aliases of every brand."""
    return brands.brand_aliases(plan_for(spark, folder).brand_day)


def brand_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active products per brand alias and category."""
    plan = plan_for(spark, folder)
    return brands.brand_product_counts(plan.item_day, brands.brand_aliases(plan.brand_day))


def brand_alias_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Aliases shared by several brands."""
    return brands.brand_alias_collisions(brands.brand_aliases(plan_for(spark, folder).brand_day))


def search_item_action_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The day's candidate categories per query from what search showed."""
    return jobs_for(spark, folder).search_item_action_stats()


def item_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and keyword on the run day: times shown and distinct visitors."""
    plan = plan_for(spark, folder)
    return events.item_impressions(events.search_impressions(plan.log_day, DEFAULT, gate_client=True))


def visitor_click_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword, item and visitor on the run day: clicks and first click second."""
    plan = plan_for(spark, folder)
    return events.visitor_click_summary(events.search_clicks(plan.log_day, DEFAULT, require_keyword_text=False))


def item_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword and item on the run day: clicks and distinct clicking visitors."""
    return events.item_click_counts(visitor_click_summary(spark, folder))


# ---- serving
def served_profiles_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The served table after the day's upsert: newest value per key."""
    jobs = jobs_for(spark, folder)
    jobs.publish_profiles()
    return jobs.served_state().select("rowkey", "cate_info", "pt")


def served_profiles_restore(spark: SparkSession, folder: str) -> DataFrame:
    """The served table put back to where it stood before the publish of 2026-11-25, from daily backups."""
    return jobs_for(spark, folder).restore_served(faulty_day=20261125)


def serving_live_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Profile versions the serving store still retains."""
    return serving.live_versions(Inputs(spark, folder).served_profiles, DEFAULT)


def served_profile_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of each key's newest served profile, and whether it has expired."""
    return serving.staleness(Inputs(spark, folder).served_profiles, DEFAULT)


def profile_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: new, dropped, changed or unchanged top leaf against the served store."""
    plan = plan_for(spark, folder)
    return serving.profile_changes(grading.first_leaves(plan.rollup), plan.inputs.served_profiles)


def daily_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the whole daily chain, or what an earlier run of it left undone; returns the row count of every stored table.

    Each input folder has its own lasting store under the work folder.
    """
    return DailyJobs(spark, Inputs(spark, folder), named_store(spark, folder)).run_all()


# ---- the tree
def category_tree_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's true depth and root, with orphans and cycles flagged."""
    ensure_checkpoint_dir(spark)
    return taxonomy.tree_depth(plan_for(spark, folder).category_day)


# ---- traffic, quality and catalogue reports
def partition_ready_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each input table has its run-day partition, and its row count."""
    inputs = Inputs(spark, folder)
    tables = {name: inputs.table(name) for name in INPUT_TABLES}
    return reports.partition_ready(tables, DEFAULT.bizdate)


def keyword_click_through_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Run-day impressions, kept clicks and click-through per keyword."""
    plan = plan_for(spark, folder)
    day = DEFAULT.bizdate
    shows = plan.keyword_impressions.where(F.col("pt") == day)
    return reports.keyword_click_through(shows, plan.clicks.where(F.col("pt") == day))


def zero_result_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords that end on no-result or few-result recommendations, over the window."""
    return reports.zero_result_keywords(plan_for(spark, folder).impressions).select(
        "key_word", "impressions", "zero_result", "few_result", "zero_share"
    )


def category_daily_click_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily kept clicks and clicking visitors per level-1 category."""
    plan = plan_for(spark, folder)
    return reports.category_daily_clicks(plan.clicks, plan.item_day, plan.tree)


def query_brand_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Which brands each segmented query's decayed clicks go to."""
    plan = plan_for(spark, folder)
    return reports.query_brand_affinity(plan.keyword_item_scores, plan.item_day)


def dictionary_click_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Kept clicks and score left after the item, dictionary and leaf matches."""
    plan = plan_for(spark, folder)
    words = plan.query_dictionary_terms.where(F.col("term_query") != "")
    totals = scoring.totals_of_groups(scoring.decayed_clicks(plan.clicks, DEFAULT), DEFAULT)
    return reports.click_coverage(totals, plan.item_day, words, plan.tree)


def unmapped_item_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run-day items by whether their category is a usable leaf."""
    plan = plan_for(spark, folder)
    return reports.unmapped_items(plan.item_day, plan.tree, plan.category_day)


def search_log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded day, click rows failing each rule of the click filter."""
    return reports.click_filter_quality(Inputs(spark, folder).search_log, DEFAULT)


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded day, exact repeats among the log rows."""
    return reports.duplicate_events(Inputs(spark, folder).search_log)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per loaded day and lag from event day to load day."""
    return reports.late_arrivals(Inputs(spark, folder).search_log)


def keyword_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Raw keywords that segment to the same query text."""
    return reports.keyword_variants(plan_for(spark, folder).query_dictionary_terms)


def client_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per operating system and app version, and whether click scoring accepts it."""
    return reports.client_mix(plan_for(spark, folder).log_window, DEFAULT)


def hot_keyword_share(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 keywords with the most log rows in the window and their share of all rows.

    The window's row count is computed first (one number), so the ranking
    needs no join with a one-row total.
    """
    window = plan_for(spark, folder).log_window
    return reports.hot_keywords(window, window.count(), 20, DEFAULT)


def visitor_search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's search sessions, split by 30-minute gaps."""
    rows = events.with_search_fields(plan_for(spark, folder).log_window, DEFAULT)
    return sessions.sessions_from_events(sessions.search_events(rows))


def category_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Category names held by more than one node of the run day's tree."""
    return reports.category_name_conflicts(plan_for(spark, folder).category_day)


def new_keywords_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords searched on the run day and on no earlier day of the window."""
    plan = plan_for(spark, folder)
    return reports.new_keywords(plan.keyword_impressions, DEFAULT.bizdate, DEFAULT.window_start)


def inactive_item_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Kept clicks on items that are not active on the run day."""
    plan = plan_for(spark, folder)
    return reports.inactive_item_clicks(plan.clicks, plan.item_day)


def search_funnel_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword over the window: impressions, kept clicks, add-to-cart events, visitors."""
    return reports.search_funnel(plan_for(spark, folder).log_window, DEFAULT)


def catalogue_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Item and category changes between the two latest snapshots."""
    inputs = Inputs(spark, folder)
    return reports.snapshot_changes(inputs.item, inputs.category, DEFAULT.previous_day, DEFAULT.bizdate)


# ---- graph, sketches and models
def query_item_components(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword communities connected through clicked items."""
    ensure_checkpoint_dir(spark)
    return graph.keyword_components(plan_for(spark, folder).clicks)


def click_graph_category_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Level-1 category shares spread from scored keywords to related keywords through shared clicks.

    Seeds are each keyword's level-1 shares of its category scores; the
    result has one row per (keyword, level-1 category) with its share and
    rank, for every keyword reached in the click graph.
    """
    ensure_checkpoint_dir(spark)
    plan = plan_for(spark, folder)
    tree = plan.tree.select(F.col("leaf_cate_id").alias("cid"), F.col("cate1_id").alias("cate_id"))
    seeded = plan.keyword_category_scores.join(tree, "cid").groupBy("key_word", "cate_id").agg(
        F.sum("click_score").alias("s")
    )
    seeds = seeded.withColumn("share", F.col("s") / F.sum("s").over(Window.partitionBy("key_word"))).drop("s")
    return graph.propagate_categories(plan.keyword_item_scores, seeds).select("key_word", "cate_id", "share", "rank")


def approx_keyword_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors per keyword over the window."""
    return sketches.keyword_visitors_estimate(plan_for(spark, folder).impressions)


def approx_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter keywords of the window's log rows with approximate counts."""
    keyword = search_keyword("kv", DEFAULT.keyword_keys)
    words = plan_for(spark, folder).log_window.select(F.when(keyword != "", keyword).alias("key_word"))
    return sketches.heavy_hitters(words)


def approx_click_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of keyword-item scores per level-1 category."""
    plan = plan_for(spark, folder)
    values = reports.mapped_clicks(plan.keyword_item_scores, plan.item_day, plan.tree)
    return sketches.score_quantiles(values, "cate1_id", "click_score")


def approx_query_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword pairs whose clicked-item sets overlap strongly."""
    return sketches.similar_pairs(plan_for(spark, folder).keyword_item_scores)


def _classifier(spark: SparkSession, folder: str):
    plan = plan_for(spark, folder)
    tree = plan.tree.select(F.col("leaf_cate_id"), "cate1_id")
    labelled = plan.leaf_intent.where(F.col("wt_clk").isNotNull())
    order = Window.partitionBy("term_query").orderBy(F.col("wt_clk").desc(), F.col("leaf_cate_id"))
    best = labelled.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    labels = best.join(tree, "leaf_cate_id").select("term_query", "cate1_id")
    queries = plan.query_dictionary_terms.where(F.col("term_query") != "").select("term_query").distinct()
    return learning.classify_queries(labels, queries)


def query_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted level-1 category for every searched query, learned from click-graded queries.

    The metadata of the column ``probability`` holds the held-out accuracy and the
    majority-label rate.
    """
    return _classifier(spark, folder)[0]


def query_category_classifier_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy and majority-label rate of the query category classifier."""
    _, quality = _classifier(spark, folder)
    return spark.createDataFrame([quality], "labelled long, held_out long, accuracy double, majority_rate double")


def keyword_click_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day kept clicks per keyword, forecast from the window's daily history."""
    daily = learning.daily_keyword_clicks(plan_for(spark, folder).clicks)
    return learning.forecast_next_day(daily, DEFAULT.bizdate)


def keyword_click_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the day-ahead forecast for the run day against the naive last-day forecast."""
    daily = learning.daily_keyword_clicks(plan_for(spark, folder).clicks)
    return learning.forecast_backtest(daily, DEFAULT.bizdate)


# ---- streaming
def _ledger(spark: SparkSession) -> Ledger:
    return Ledger(spark, fresh_store(spark, "stream").root)


def stream_keyword_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept-click counts per load day and keyword, maintained from the log as a stream."""
    return stream_jobs.keyword_click_counts(spark, folder, _ledger(spark), DEFAULT)


def stream_click_features(spark: SparkSession, folder: str) -> DataFrame:
    """The click-feature table maintained from the log as a stream."""
    return stream_jobs.click_features(spark, folder, _ledger(spark), DEFAULT)


def stream_keyword_item_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword-item scores maintained from the log as a stream."""
    return stream_jobs.keyword_item_scores(spark, folder, _ledger(spark), DEFAULT)


def stream_keyword_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day keyword impressions and visitors maintained from the log as a stream."""
    return stream_jobs.keyword_impressions(spark, folder, _ledger(spark), DEFAULT)


def stream_search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor search sessions emitted from the log as a stream once closed."""
    return stream_jobs.search_sessions(spark, folder, _ledger(spark), DEFAULT)


def stream_new_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords at their first impression, from the log as a stream."""
    return stream_jobs.new_keywords(spark, folder, _ledger(spark), DEFAULT)


def stream_profile_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """The served table after the day's published profiles arrive as a stream of upserts."""
    jobs = jobs_for(spark, folder)
    jobs.publish_profiles()
    published = jobs.store.path(PROFILE_BACKUP) + f"/pt={DEFAULT.bizdate}"
    return stream_jobs.profile_upserts(spark, published, jobs.inputs.served_profiles, _ledger(spark), DEFAULT.bizdate)
