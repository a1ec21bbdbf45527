"""Column expressions shared by the jobs.

Every function returns a ``Column`` built from ``pyspark.sql.functions``, so
the work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmap.config import DEFAULT, RESULTS_LIST_STEM, RESULTS_PAGE, RunConfig


def space_trim(c: Column) -> Column:
    """Trim ASCII spaces only; tabs and the ideographic space stay."""
    return F.trim(c, F.lit(" "))


def search_keyword(kv: Column | str = "kv", keys=DEFAULT.keyword_keys) -> Column:
    """First non-null of the keyword keys, each space-trimmed, case kept.

    An empty first key hides a filled later one: coalesce only skips nulls.
    """
    kv = F.col(kv) if isinstance(kv, str) else kv
    return F.coalesce(*[space_trim(kv[k]) for k in keys])


def visitor_id(imei="imei", imsi="imsi", device_id="device_id", userid="userid") -> Column:
    """The four identifiers joined with no separator; null when any is null."""
    return F.concat(F.col(imei), F.col(imsi), F.col(device_id), F.col(userid))


def supported_client(os="os", version="version", config: RunConfig = DEFAULT) -> Column:
    """Client gate of click scoring: a minimum app version per OS, compared as text.

    Text comparison is by code point, so ``'10.0.1' < '4.1'``; null OS or
    version fails.
    """
    cond = F.lit(False)
    for name, least in config.min_versions:
        cond = cond | ((F.col(os) == name) & (F.col(version) >= least))
    return F.coalesce(cond, F.lit(False))


def on_search_surface(suffix: str, kv: Column | str = "kv", config: RunConfig = DEFAULT) -> Column:
    """True when the row was logged on a search surface.

    ``suffix`` picks the list labels of clicks or of impressions.
    """
    kv = F.col(kv) if isinstance(kv, str) else kv
    labels = [stem + suffix for stem in config.list_stems]
    cond = (
        (kv["page"] == RESULTS_PAGE)
        | (kv["name"] == RESULTS_LIST_STEM + suffix)
        | kv["e_name"].isin(labels)
    )
    return F.coalesce(cond, F.lit(False))


def usable_text(c: Column | str) -> Column:
    """Not null, not empty and not the word ``null`` in any case; not trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (F.length(c) > 0) & (F.lower(c) != "null")


def positive_ids(*cols: str) -> Column:
    """Every listed id column is non-null and positive."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) > 0)
    return cond


def valid_rows(df, id_cols: list[str], active_only: bool = False):
    """Rows whose listed ids are positive; with ``active_only`` also ``status = 1``."""
    cond = positive_ids(*id_cols)
    if active_only:
        cond = cond & (F.col("status") == 1)
    return df.where(cond)


def is_plain_int(c: Column | str) -> Column:
    """Whether a text is an optional sign and digits, however many."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(r"\A[+-]?[0-9]+\z")


def plain_int_id(c: Column | str) -> Column:
    """A bigint when the text is a plain integer (optional sign, digits), else null.

    ``'12.0'``, ``' 12'`` and ``'abc'`` give null and so match no catalogue id.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_plain_int(c), c.try_cast("bigint"))


def time_decay(ts: Column | str, config: RunConfig = DEFAULT) -> Column:
    """Logistic decay of a click's weight with its age in fractional days.

    ``fresh`` at age 0 or less, ``stale`` at the horizon or beyond, else
    ``1 / (1 + b^(d / mid - 1))`` with ``b = fresh / (1 - fresh)``, which is
    0.5 at the midpoint.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    age = (F.lit(config.as_of) - ts).cast("double") / F.lit(86_400_000.0)
    base = config.decay_fresh / (1.0 - config.decay_fresh)
    curve = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(base), age / F.lit(config.decay_mid_days) - F.lit(1.0)))
    return (
        F.when(age <= 0, F.lit(config.decay_fresh))
        .when(age >= config.decay_horizon_days, F.lit(config.decay_stale))
        .otherwise(curve)
    )


def click_weight(ts: Column | str, max_ts: Column | str, config: RunConfig = DEFAULT) -> Column:
    """Base weight per click plus the bonus when it is the visitor's last click."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    max_ts = F.col(max_ts) if isinstance(max_ts, str) else max_ts
    return F.lit(config.click_base) + F.when(ts == max_ts, F.lit(config.last_click_bonus)).otherwise(F.lit(0.0))


def encode_row_key(c: Column | str) -> Column:
    """Standard padded base64 of the UTF-8 bytes, without line breaks."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.base64(F.encode(c, "UTF-8")), r"[\r\n]", "")


def plain_decimal(score: Column | str, places: int = 4) -> Column:
    """A score as plain decimal text with a fixed number of places.

    Rounds half away from zero through a decimal, so no exponent appears.
    """
    score = F.col(score) if isinstance(score, str) else score
    return F.round(score.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})").cast("string")


def day_of_ts(ts: Column | str) -> Column:
    """UTC calendar day of an epoch-ms time as a ``yyyyMMdd`` bigint, independent of session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(ts / F.lit(86_400_000))
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    return F.date_format(date, "yyyyMMdd").cast("bigint")


def pt_date(pt: Column | str = "pt") -> Column:
    """A ``yyyyMMdd`` bigint as a date."""
    pt = F.col(pt) if isinstance(pt, str) else pt
    return F.to_date(pt.cast("string"), "yyyyMMdd")
