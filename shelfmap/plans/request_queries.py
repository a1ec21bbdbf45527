"""Named queries over search requests, their actions and the item history.

Like ``shelfmap.plans.queries``, each takes a Spark session and an input
folder and returns a DataFrame for the run day of ``shelfmap.config.DEFAULT``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT
from shelfmap.operators import item_history, reports, requests
from shelfmap.plans.build import DailyPlan
from shelfmap.sources.store import fresh_store
from shelfmap.sources.tables import Inputs
from shelfmap.streaming import request_jobs
from shelfmap.streaming.ledger import Ledger


def search_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily empty and abandoned searches, reciprocal rank and time to the first click."""
    inputs = Inputs(spark, folder)
    return requests.daily_quality(inputs.table("search_request"), inputs.table("search_action"))


def query_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    """What people search next, with success, when a search got no click."""
    inputs = Inputs(spark, folder)
    return requests.reformulations(inputs.table("search_request"), inputs.table("search_action"))


def keyword_item_appeal(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often an item is clicked for a query than its places in the lists explain."""
    inputs = Inputs(spark, folder)
    return requests.item_appeal(inputs.table("search_request"), inputs.table("search_action"))


def related_items(spark: SparkSession, folder: str) -> DataFrame:
    """For each item the ten most often clicked in the same visits."""
    return requests.related_items(Inputs(spark, folder).table("search_action"))


def item_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored item category history, brought up to date with the run day's snapshot."""
    plan = DailyPlan(Inputs(spark, folder))
    history = plan.inputs.table("item_history")
    return item_history.update_history(fresh_store(spark), history, plan.item_day, DEFAULT.bizdate)


def recategorised_click_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Click score credited today to another category than the item had when it was clicked."""
    plan = DailyPlan(Inputs(spark, folder))
    return item_history.recategorised_clicks(plan.click_features, plan.inputs.table("item_history"), plan.item_day)


def unmapped_item_categories(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested leaf category for every clicked item that has no usable one."""
    plan = DailyPlan(Inputs(spark, folder))
    reasons = reports.item_category_reasons(plan.item_day, plan.tree, plan.category_day)
    return reports.suggested_categories(reasons, plan.keyword_item_scores, plan.leaf_intent, plan.tree)


def profile_next_day_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often the run day's clicks fall into the leaves predicted from the days before."""
    inputs = Inputs(spark, folder)
    before = DailyPlan(inputs, replace(DEFAULT, bizdate=DEFAULT.previous_day))
    today = DailyPlan(inputs)
    mapped = reports.mapped_clicks(today.clicks_day, today.item_day, today.tree)
    return reports.prediction_hits(before.graded.where(F.col("level") == "leaf"), mapped)


def stream_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each click or cart event with its search and its place in the list, both read as streams."""
    return request_jobs.click_attribution(spark, folder, Ledger(spark, fresh_store(spark, "stream").root))


def stream_search_sessions_late(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions over searches and actions that arrive as streams, up to 14 days late."""
    return request_jobs.late_sessions(spark, folder, Ledger(spark, fresh_store(spark, "stream").root))
