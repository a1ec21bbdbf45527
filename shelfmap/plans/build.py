"""Lazy results of one daily run.

``DailyPlan`` names every intermediate result of the run as a DataFrame
built from the input tables.  Nothing runs until an action; each property
is built once per plan, so results that feed several outputs share one
logical subtree, which Spark can reuse as a single exchange.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT, RunConfig
from shelfmap.operators import events, grading, profiles, scoring, taxonomy, terms
from shelfmap.sources.tables import Inputs, read_snapshot, read_window


class DailyPlan:
    """All results of the run day ``config.bizdate`` over ``inputs``."""

    def __init__(self, inputs: Inputs, config: RunConfig = DEFAULT, dictionary: DataFrame | None = None, clicks: DataFrame | None = None):
        self.inputs = inputs
        self.config = config
        self._dictionary = dictionary
        self._clicks = clicks

    # ---- inputs, restricted to the days they are read for
    @cached_property
    def log_window(self) -> DataFrame:
        return read_window(self.inputs.search_log, self.config.window_start, self.config.bizdate)

    @cached_property
    def log_day(self) -> DataFrame:
        return read_snapshot(self.inputs.search_log, self.config.bizdate)

    @cached_property
    def item_day(self) -> DataFrame:
        return read_snapshot(self.inputs.item, self.config.bizdate)

    @cached_property
    def category_day(self) -> DataFrame:
        return read_snapshot(self.inputs.category, self.config.bizdate)

    @cached_property
    def brand_day(self) -> DataFrame:
        return read_snapshot(self.inputs.brand, self.config.bizdate)

    @cached_property
    def product_window(self) -> DataFrame:
        return read_window(self.inputs.product, self.config.window_start, self.config.bizdate)

    # ---- clicks
    @cached_property
    def clicks(self) -> DataFrame:
        """Kept search clicks of the window: stored ones if given, else from the log."""
        return self._clicks if self._clicks is not None else events.search_clicks(self.log_window, self.config)

    @cached_property
    def click_features(self) -> DataFrame:
        return events.click_features(self.clicks)

    @cached_property
    def clicks_day(self) -> DataFrame:
        return events.search_clicks(self.log_day, self.config)

    @cached_property
    def click_features_day(self) -> DataFrame:
        return events.click_features(self.clicks_day, by_day=False)

    @cached_property
    def keyword_item_scores(self) -> DataFrame:
        return scoring.keyword_item_scores(self.clicks, self.config)

    # ---- impressions and the query dictionary
    @cached_property
    def impressions(self) -> DataFrame:
        return events.search_impressions(self.log_window, self.config)

    @cached_property
    def keyword_impressions(self) -> DataFrame:
        return events.keyword_impressions(self.impressions)

    @cached_property
    def query_dictionary_terms(self) -> DataFrame:
        """Dictionary rows without weights: ``(pt, raw_query, term_query)``; enough for scoring."""
        if self._dictionary is not None:
            return self._dictionary.select("pt", "raw_query", "term_query")
        words = (
            self.impressions.select("pt", F.col("key_word").alias("raw_query"))
            .where(terms.usable_text("raw_query") & terms.no_line_breaks("raw_query"))
            .distinct()
        )
        return terms.segmented(words, "raw_query", "term_query")

    @cached_property
    def query_dictionary(self) -> DataFrame:
        if self._dictionary is not None:
            return self._dictionary
        return terms.query_dictionary_rows(self.keyword_impressions)

    # ---- tree, category scores and roll-ups
    @cached_property
    def tree(self) -> DataFrame:
        return taxonomy.flatten_categories(self.category_day)

    @cached_property
    def keyword_category_scores(self) -> DataFrame:
        return scoring.keyword_category_scores(
            self.keyword_item_scores, self.item_day, self.query_dictionary_terms, self.config
        )

    @cached_property
    def rollup(self) -> DataFrame:
        return scoring.query_category_rollup(self.keyword_category_scores, self.tree)

    # ---- grading and outputs
    @cached_property
    def candidates(self) -> DataFrame:
        return grading.select_candidates(self.rollup, self.config)

    @cached_property
    def graded(self) -> DataFrame:
        return grading.grade_by_entropy(self.candidates)

    @cached_property
    def leaf_queries(self) -> DataFrame:
        """The queries that have at least one leaf row."""
        return self.rollup.where(F.col("level") == "leaf").select("term_query").distinct()

    @cached_property
    def leaf_intent(self) -> DataFrame:
        return self.graded.where(F.col("level") == "leaf").select(
            "term_query",
            F.col("cate_id").alias("leaf_cate_id"),
            F.col("cate_name").alias("leaf_cate_name"),
            "wt_clk",
            "nm_wt_clk",
            "cat_lv",
            "is_peak",
        )

    @cached_property
    def profile(self) -> DataFrame:
        return profiles.query_profile(self.rollup)

    @cached_property
    def documents(self) -> DataFrame:
        return grading.category_documents(self.graded, self.leaf_queries)

    @cached_property
    def top_leaf_categories(self) -> DataFrame:
        return grading.top_leaf_categories(self.graded, self.leaf_queries)
