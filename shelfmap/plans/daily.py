"""The daily chain with its stored tables.

Each ``DailyJobs`` method runs one job of the chain: it computes its result
from the inputs or from tables earlier jobs stored, writes it the way the
serving side expects (whole table, named day partition, new days only) and
returns the stored rows read back.  Reading stored tables back also cuts the
lineage between jobs, so a lost executor recomputes from the last written
table, not from the raw log.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT, RunConfig
from shelfmap.operators import brands, events, grading, profiles, sampling, scoring, serving, terms
from shelfmap.plans.build import DailyPlan
from shelfmap.sources.journal import END, RunJournal
from shelfmap.sources.key_value import KeyValueTable
from shelfmap.sources.store import Store
from shelfmap.sources.tables import Inputs, read_window
from shelfmap.sources.tsv import export_tsv, load_tsv

# Names of the stored tables.
TREE = "category_tree"
KEPT_CLICKS = "kept_clicks"
CLICK_FEATURES = "click_features"
CLICK_FEATURES_DAY = "click_features_day"
CATEGORY_SCORES = "keyword_category_score"
LEAF_SCORES, CATE2_SCORES, CATE1_SCORES = "query_leaf_score", "query_cate2_score", "query_cate1_score"
PROFILE_PLAIN, PROFILE_ENCODED = "query_profile", "query_profile_rowkey"
PROFILE_BACKUP = "category_profile_backup"
SERVED = "served_category_profiles"
SERVED_CELLS = "served_cell_backup"
TOP_LEAF = "top_leaf_category"
QUERY_DICTIONARY = "query_dictionary"
TITLE_DICTIONARY = "title_dictionary"
CATEGORY_DICTIONARY = "category_dictionary"
BRAND_DICTIONARY = "brand_dictionary"
SAMPLE = "query_sample"
BRAND_PROFILE = "brand_profile"
KEYWORD_IMPRESSIONS = "keyword_impressions"
ITEM_IMPRESSIONS, VISITOR_CLICKS, ITEM_CLICKS = "item_impressions", "visitor_click_summary", "item_click_counts"
SHOWN_CATEGORIES = "query_category_impressions"
# Partition column of key-value tables that keep one whole state per run day.
RUN_DAY = "run_day"


@dataclass
class DailyJobs:
    """The jobs of run day ``config.bizdate`` over ``inputs``, storing into ``store``."""

    spark: SparkSession
    inputs: Inputs
    store: Store
    config: RunConfig = DEFAULT
    # Score from the stored query dictionary (the daily chain) or from the
    # same dictionary computed inside the scoring plan (a job run on its own).
    stored_dictionary_input: bool = True
    # Set while the whole chain runs.
    journal: RunJournal | None = None
    _done: dict = field(default_factory=dict, repr=False)

    def _once(self, name: str, job: Callable[[], object], stored: Callable[[], DataFrame] | None = None) -> DataFrame | None:
        """Runs a storing job once per run and returns what it stored.

        A step that the journal lists as finished is not run again, also after a restart.
        """
        if name not in self._done:
            if self.journal is None:
                job()
            elif name not in self.journal.finished:
                job()
                self.journal.finish(name)
            self._done[name] = stored() if stored else None
        return self._done[name]

    @cached_property
    def plan(self) -> DailyPlan:
        return DailyPlan(self.inputs, self.config)

    # ---- tree and clicks
    def category_tree(self) -> DataFrame:
        return self._once(TREE, lambda: self.store.replace_table(self.plan.tree, TREE), lambda: self.store.read(TREE))

    def kept_clicks(self) -> DataFrame:
        """The kept search clicks of the window as narrow rows: the log is read for them once."""
        return self._once(
            KEPT_CLICKS, lambda: self.store.replace_table(self.plan.clicks, KEPT_CLICKS), lambda: self.store.read(KEPT_CLICKS)
        )

    def click_features(self) -> DataFrame:
        return self.store.replace_table(events.click_features(self.kept_clicks()), CLICK_FEATURES)

    def click_features_day(self) -> DataFrame:
        return self.store.replace_table(self.plan.click_features_day, CLICK_FEATURES_DAY)

    # ---- dictionaries
    def _dictionary_days(self, table: str, rows_for_days, kind: str, days: list[int]) -> DataFrame:
        """Builds the days of ``days`` the stored dictionary lacks, through a tab-separated export."""
        missing = self.store.missing_days(table, days)
        if missing:
            rows = rows_for_days(missing)
            staging = self.store.path(f"_export/{table}/{self.config.bizdate}")
            export_tsv(rows, staging, terms.dictionary_columns(kind), partition_by="pt")
            reloaded = load_tsv(self.spark, staging, terms.dictionary_columns(kind))
            # Without any row there are no day folders, and so no day column.
            if "pt" in reloaded.columns:
                reloaded = reloaded.withColumn("pt", F.col("pt").cast("bigint")).where(F.col("pt").isin(missing))
                self.store.replace_days(reloaded, table)
            self.store.mark_built(table, missing)
        if self.store.exists(table):
            self.store.expire(table, self.config.expiry_cutoff)
        return self.stored_dictionary(table, kind)

    def stored_dictionary(self, table: str, kind: str) -> DataFrame:
        """The live days of a dictionary; none if no day had any text so far."""
        if not self.store.exists(table):
            columns = ", ".join(f"{c} string" for c in terms.dictionary_columns(kind))
            return self.spark.createDataFrame([], f"pt long, {columns}")
        df = self.store.read(table, expired_through=self.config.expiry_cutoff)
        return df.select("pt", *[c for c in df.columns if c != "pt"])

    def query_dictionary(self) -> DataFrame:
        """Query dictionary of the window: only missing days are built, from that day's impressions."""

        def rows(days: list[int]) -> DataFrame:
            log = self.inputs.search_log.where(F.col("pt").isin(days))
            impressions = events.search_impressions(log, self.config)
            return terms.query_dictionary_rows(events.keyword_impressions(impressions))

        build = lambda: self._dictionary_days(QUERY_DICTIONARY, rows, "query", self.config.window_days_list())
        return self._once(QUERY_DICTIONARY, build, lambda: self.stored_dictionary(QUERY_DICTIONARY, "query"))

    def title_dictionary(self) -> DataFrame:
        """Title dictionary: one partition per product snapshot day of the window."""
        product = self.plan.product_window
        snapshot_days = [int(r.pt) for r in product.select("pt").distinct().collect()]

        def rows(days: list[int]) -> DataFrame:
            return terms.title_dictionary_rows(product.where(F.col("pt").isin(days)))

        return self._dictionary_days(TITLE_DICTIONARY, rows, "doc", sorted(snapshot_days))

    def _day_dictionary(self, table: str, rows: DataFrame, kind: str) -> DataFrame:
        day = self.config.bizdate
        staging = self.store.path(f"_export/{table}/{day}")
        export_tsv(rows.drop("pt"), staging, terms.dictionary_columns(kind))
        reloaded = load_tsv(self.spark, staging, terms.dictionary_columns(kind))
        self.store.replace_partition(reloaded, table, day)
        self.store.expire(table, self.config.expiry_cutoff)
        return self.stored_dictionary(table, kind)

    def category_dictionary(self) -> DataFrame:
        rows = terms.category_dictionary_rows(self.plan.category_day, self.config.bizdate)
        return self._day_dictionary(CATEGORY_DICTIONARY, rows, "cate")

    def brand_dictionary(self) -> DataFrame:
        rows = terms.brand_dictionary_rows(self.plan.brand_day, self.config.bizdate)
        return self._day_dictionary(BRAND_DICTIONARY, rows, "brand")

    def keyword_impressions(self) -> DataFrame:
        """Per-day keyword impressions, one stored partition per day of the window."""
        self.store.replace_days(self.plan.keyword_impressions, KEYWORD_IMPRESSIONS)
        self.store.register(KEYWORD_IMPRESSIONS)
        return read_window(self.store.read(KEYWORD_IMPRESSIONS), self.config.window_start, self.config.bizdate)

    # ---- scores and roll-ups
    @cached_property
    def scoring_plan(self) -> DailyPlan:
        """The run's plan, over the stored dictionary and clicks when ``stored_dictionary_input``."""
        if not self.stored_dictionary_input:
            return self.plan
        dictionary = read_window(self.query_dictionary(), self.config.window_start, self.config.bizdate)
        return DailyPlan(self.inputs, self.config, dictionary=dictionary, clicks=self.kept_clicks())

    def keyword_category_scores(self) -> DataFrame:
        """Scores of the run day, stored as its partition; partitions past their lifetime are expired."""
        stored = lambda: self.store.read_day(CATEGORY_SCORES, self.config.bizdate)
        return self._once(CATEGORY_SCORES, self._keyword_category_scores, stored)

    def _keyword_category_scores(self) -> None:
        self.store.replace_partition(self.scoring_plan.keyword_category_scores, CATEGORY_SCORES, self.config.bizdate)
        self.store.expire(CATEGORY_SCORES, self.config.scores_expired_through)

    def rollup(self) -> DataFrame:
        """The three level tables, replaced; returned as one long table."""
        return self._once(LEAF_SCORES, self._rollup, self.stored_rollup)

    def _rollup(self) -> None:
        tree = self.category_tree()
        rolled = scoring.query_category_rollup(self.keyword_category_scores(), tree).persist()
        for level, table in (("leaf", LEAF_SCORES), ("cate2", CATE2_SCORES), ("cate1", CATE1_SCORES)):
            self.store.replace_table(rolled.where(F.col("level") == level).drop("level"), table)
        rolled.unpersist()

    def stored_rollup(self) -> DataFrame:
        parts = [
            self.store.read(table).select("term_query", F.lit(level).alias("level"), "cate_id", "cate_name", "click_score")
            for level, table in (("leaf", LEAF_SCORES), ("cate2", CATE2_SCORES), ("cate1", CATE1_SCORES))
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def query_profile(self) -> DataFrame:
        profile = profiles.query_profile(self.rollup())
        self.store.replace_table(profile.drop("rowkey"), PROFILE_PLAIN)
        self.store.replace_table(profile.drop("term_query"), PROFILE_ENCODED)
        plain = self.store.read(PROFILE_PLAIN)
        return plain.select(
            "term_query", profiles.encode_row_key("term_query").alias("rowkey"), "leaf_cate_score", "cate2_score", "cate1_score"
        )

    # ---- grading and publishing
    def _graded(self, rollup: DataFrame) -> tuple[DataFrame, DataFrame]:
        graded = grading.grade_by_entropy(grading.select_candidates(rollup, self.config))
        queries = rollup.where(F.col("level") == "leaf").select("term_query").distinct()
        return graded, queries

    def publish_profiles(self) -> DataFrame:
        """Backs up the day's JSON documents by day, upserts them into the served table, expires old backups."""
        day = self.config.bizdate
        graded, queries = self._graded(self.rollup())
        docs = grading.category_documents(graded, queries).select("rowkey", "cate_info")
        today = self.store.replace_partition(docs, PROFILE_BACKUP, day)
        self.store.expire(PROFILE_BACKUP, self.config.backups_expired_through)
        self.served.upsert(today, day)
        return today

    @cached_property
    def served(self) -> serving.ServedTable:
        table = KeyValueTable(self.spark, self.store.path(SERVED), ("rowkey",))
        return serving.ServedTable(table, self.inputs.served_profiles)

    def served_state(self) -> DataFrame:
        """The served key-value state after the run day."""
        return self.served.state(self.config.bizdate)

    def restore_served(self, faulty_day: int) -> DataFrame:
        """Puts back the served profiles as they stood before the publish of ``faulty_day``.

        Works from the serving store's cells, kept as one backup partition per day, as
        far as these have not expired.  Keys that only later days hold go.
        """
        self.store.replace_days(self.inputs.served_profiles, SERVED_CELLS)
        self.store.expire(SERVED_CELLS, self.config.backups_expired_through)
        before = self.store.table(SERVED_CELLS).where(F.col("pt") < faulty_day)
        self.served.table.replace(serving.newest_backups(before))
        return self.served_state()

    def top_leaf_categories(self) -> DataFrame:
        graded, queries = self._graded(self.rollup())
        return self.store.replace_table(grading.top_leaf_categories(graded, queries), TOP_LEAF)

    def query_sample(self) -> DataFrame:
        """Upserts the one-row sample into the sample key-value table (one state per run day)."""
        leaf = self.rollup().where(F.col("level") == "leaf")
        row = sampling.sample_row(sampling.sample_queries(sampling.query_strength(leaf, self.config), self.config), self.config)
        day = self.config.bizdate
        before = self.store.latest_before(SAMPLE, day, RUN_DAY)
        if before is not None:
            kept = self.store.read_day(SAMPLE, before, RUN_DAY).join(row.select("rowkey"), "rowkey", "left_anti")
            row = kept.unionByName(row)
        state = self.store.replace_partition(row, SAMPLE, day, RUN_DAY)
        return state.where(F.col("rowkey") == self.config.sample_rowkey)

    def brand_profile(self) -> DataFrame:
        aliases = brands.brand_aliases(self.plan.brand_day)
        counts = brands.brand_product_counts(self.plan.item_day, aliases)
        return self.store.replace_table(brands.brand_profile(counts, self.category_tree()), BRAND_PROFILE)

    def search_item_action_stats(self) -> DataFrame:
        """Stores the day's item impressions, visitor click summary and item clicks, then shown categories."""
        day_log = self.plan.log_day
        shown = self.store.replace_table(
            events.item_impressions(events.search_impressions(day_log, self.config, gate_client=True)), ITEM_IMPRESSIONS
        )
        summary = self.store.replace_table(
            events.visitor_click_summary(events.search_clicks(day_log, self.config, require_keyword_text=False)),
            VISITOR_CLICKS,
        )
        self.store.replace_table(events.item_click_counts(summary), ITEM_CLICKS)
        if self.stored_dictionary_input:
            dictionary = self.query_dictionary().where(F.col("pt") == self.config.bizdate)
        else:
            dictionary = self.plan.query_dictionary_terms.where(F.col("pt") == self.config.bizdate)
        stats = shown_categories(shown, self.plan.item_day, dictionary)
        return self.store.replace_table(stats, SHOWN_CATEGORIES)

    # ---- the whole chain
    def run_all(self) -> DataFrame:
        """Runs every job of the day in dependency order.

        The store's journal lists the finished steps: a run that stopped goes on with the
        first unfinished one, and ends like a run that never stopped.  After a complete
        run the next one computes the day anew, but for the dictionary days it finds.
        Returns one row per stored table with its row count.
        """
        self.journal = RunJournal(self.spark, self.store.path("_journal"), self.config.bizdate)
        steps = (
            self.query_dictionary,
            self.title_dictionary,
            self.category_dictionary,
            self.brand_dictionary,
            self.keyword_impressions,
            self.click_features,
            self.click_features_day,
            self.query_profile,
            self.publish_profiles,
            self.top_leaf_categories,
            self.query_sample,
            self.brand_profile,
            self.search_item_action_stats,
        )
        for step in steps:
            self._once(f"step {step.__name__}", step)
        self.journal.finish(END)
        self.journal = None
        return self.table_counts()

    def table_counts(self) -> DataFrame:
        tables = [
            (QUERY_DICTIONARY, self.stored_dictionary(QUERY_DICTIONARY, "query")),
            (TITLE_DICTIONARY, self.stored_dictionary(TITLE_DICTIONARY, "doc")),
            (CATEGORY_DICTIONARY, self.stored_dictionary(CATEGORY_DICTIONARY, "cate")),
            (BRAND_DICTIONARY, self.stored_dictionary(BRAND_DICTIONARY, "brand")),
            (KEYWORD_IMPRESSIONS, self.store.read(KEYWORD_IMPRESSIONS)),
            (TREE, self.store.read(TREE)),
            (KEPT_CLICKS, self.store.read(KEPT_CLICKS)),
            (CLICK_FEATURES, self.store.read(CLICK_FEATURES)),
            (CLICK_FEATURES_DAY, self.store.read(CLICK_FEATURES_DAY)),
            (CATEGORY_SCORES, self.store.read(CATEGORY_SCORES, self.config.scores_expired_through)),
            (LEAF_SCORES, self.store.read(LEAF_SCORES)),
            (CATE2_SCORES, self.store.read(CATE2_SCORES)),
            (CATE1_SCORES, self.store.read(CATE1_SCORES)),
            (PROFILE_PLAIN, self.store.read(PROFILE_PLAIN)),
            (PROFILE_ENCODED, self.store.read(PROFILE_ENCODED)),
            (PROFILE_BACKUP, self.store.read(PROFILE_BACKUP, self.config.backups_expired_through)),
            (SERVED, self.served_state()),
            (TOP_LEAF, self.store.read(TOP_LEAF)),
            (SAMPLE, self.store.read_day(SAMPLE, self.config.bizdate, RUN_DAY)),
            (BRAND_PROFILE, self.store.read(BRAND_PROFILE)),
            (ITEM_IMPRESSIONS, self.store.read(ITEM_IMPRESSIONS)),
            (VISITOR_CLICKS, self.store.read(VISITOR_CLICKS)),
            (ITEM_CLICKS, self.store.read(ITEM_CLICKS)),
            (SHOWN_CATEGORIES, self.store.read(SHOWN_CATEGORIES)),
        ]
        counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out


def shown_categories(shown: DataFrame, item: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(term_query, cid, show_pv, show_uv)``: candidate categories from what search showed.

    ``show_uv`` sums per-item distinct counts, so it is not distinct.
    """
    items = scoring.catalogue_items(item)
    words = dictionary.select(F.col("raw_query").alias("key_word"), "term_query")
    mapped = shown.withColumn("item_key", scoring.plain_int_id("item_id")).join(items, "item_key").join(words, "key_word")
    return mapped.groupBy("term_query", "cid").agg(
        F.sum("show_pv").cast("bigint").alias("show_pv"), F.sum("show_uv").cast("bigint").alias("show_uv")
    )


def jobs_for(spark: SparkSession, folder: str, store: Store, config: RunConfig = DEFAULT) -> DailyJobs:
    return DailyJobs(spark, Inputs(spark, folder), store, config)

