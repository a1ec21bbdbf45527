"""Run settings of the daily category-intent jobs.

Every constant that decides a result lives here, so that a job is a pure
function of its input tables and one ``RunConfig``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Search-surface labels of the app's event log.  A row is on a search
# surface when kv['page'] is the results page, kv['name'] is the results
# list label, or kv['e_name'] is one of the list labels.  The list labels
# end in a suffix that tells clicks from impressions.
RESULTS_PAGE = "搜索结果页"
CLICK_SUFFIX = "点击"
IMPRESSION_SUFFIX = "曝光"
# Stems of the list labels, in this order: results list, category-search
# results list, zero-result recommendations (two spellings), few-result
# recommendations.
RESULTS_LIST_STEM = "搜索结果页_商品list_"
LIST_STEMS = (
    "搜索结果页_商品list_",
    "分类搜索结果页_商品list_",
    "搜索结果页_零结果_推荐商品list_",
    "搜索无结果页_推荐商品list_",
    "搜索结果页_少结果_推荐商品list_",
)
ZERO_RESULT_STEMS = ("搜索结果页_零结果_推荐商品list_", "搜索无结果页_推荐商品list_")
FEW_RESULT_STEMS = ("搜索结果页_少结果_推荐商品list_",)

# Keys of the search keyword in kv, first non-null wins.
KEYWORD_KEYS = ("keyword", "key_word", "keyWord")

# Event types the jobs read.
CLICK_EVENT = "event_click"
IMPRESSION_EVENT = "list_show"
CART_EVENT = "add_cart"

DAY_MS = 86_400_000


def parse_day(day: int | str) -> dt.date:
    """``yyyyMMdd`` as a number or text to a date."""
    return dt.datetime.strptime(str(day), "%Y%m%d").date()


def day_number(day: dt.date) -> int:
    """A date to its ``yyyyMMdd`` number, the form of every ``pt`` column."""
    return int(day.strftime("%Y%m%d"))


def shift_day(day: int, days: int) -> int:
    """``yyyyMMdd`` moved by a number of days."""
    return day_number(parse_day(day) + dt.timedelta(days=days))


def day_range(first: int, last: int) -> list[int]:
    """Every ``yyyyMMdd`` from first to last, both included."""
    start, end = parse_day(first), parse_day(last)
    return [day_number(start + dt.timedelta(days=i)) for i in range((end - start).days + 1)]


@dataclass(frozen=True)
class RunConfig:
    """Settings of one daily run.

    ``bizdate`` is the run day; the click window and the dictionaries cover
    the ``window_days`` days that end on it.  ``as_of`` (epoch ms) is the time
    clicks are aged against; by default the UTC midnight that ends the run
    day, so that a rerun gives the same scores.
    """

    bizdate: int = 20261130
    window_days: int = 180
    as_of_ms: int | None = None
    # Client gate: minimum app version per operating system, compared as text.
    min_versions: tuple[tuple[str, str], ...] = (("android", "4.1"), ("ios", "4.0"))
    # Click weight: base per click, bonus for the visitor's last click of the day.
    click_base: float = 10.0
    last_click_bonus: float = 50.0
    # Decay: 0.99 at age 0, 0.5 at the midpoint, 0.01 at the horizon.
    decay_horizon_days: float = 180.0
    decay_mid_days: float = 90.0
    decay_fresh: float = 0.99
    decay_stale: float = 0.01
    # Grading.
    candidates: int = 15
    threshold_entries: int = 5
    # Query sample.
    sample_strength_top: int = 5
    sample_limit: int = 60_000
    sample_step: int = 10
    sample_offset: int = 7
    sample_rowkey: str = "random_id"
    # Lifetimes of stored tables, in days.
    score_lifetime_days: int = 5
    backup_lifetime_days: int = 30
    serving_ttl_days: int = 10
    serving_versions: int = 3
    # Dictionary day count multiplies keyword scores ('per_day') or not ('once').
    dictionary_days: str = "per_day"
    keyword_keys: tuple[str, ...] = KEYWORD_KEYS
    list_stems: tuple[str, ...] = field(default=LIST_STEMS)

    @property
    def window_start(self) -> int:
        """First day of the window, ``bizdate`` being the last."""
        return shift_day(self.bizdate, -(self.window_days - 1))

    @property
    def expiry_cutoff(self) -> int:
        """Dictionary days at or before this are expired."""
        return shift_day(self.bizdate, -self.window_days)

    @property
    def scores_expired_through(self) -> int:
        """Score partitions at or before this are older than their lifetime."""
        return shift_day(self.bizdate, -self.score_lifetime_days - 1)

    @property
    def backups_expired_through(self) -> int:
        """Profile backups at or before this are older than their lifetime."""
        return shift_day(self.bizdate, -self.backup_lifetime_days - 1)

    @property
    def previous_day(self) -> int:
        return shift_day(self.bizdate, -1)

    @property
    def as_of(self) -> int:
        if self.as_of_ms is not None:
            return self.as_of_ms
        end = parse_day(self.bizdate) + dt.timedelta(days=1)
        return int(dt.datetime(end.year, end.month, end.day, tzinfo=dt.timezone.utc).timestamp() * 1000)

    def window_days_list(self) -> list[int]:
        return day_range(self.window_start, self.bizdate)


DEFAULT = RunConfig()
