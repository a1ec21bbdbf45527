"""Term dictionaries: segmented text with term weights, per day and source.

A dictionary row is ``(pt, raw_type, raw_info, raw_<kind>, term_<kind>,
tw_<kind>)``.  Four sources feed one shape: search keywords (type 1),
category names (2), product titles (3) and whole brand names (4).

Term weights are ``tf x (1 + ln((N + 1) / (df + 1)))`` (inverse document
frequency, Sparck Jones 1972) with ``N`` and ``df`` counted over the
distinct texts of one (type, day), scaled to sum to 1 per text and written
as a JSON object of terms in order of first occurrence (``{}`` for a text
without terms).  Document
frequencies come from one aggregation per (day, term) and one join, so a
very common term is a single row on the small side of that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.functions.columns import usable_text
from shelfmap.functions.text import segment_terms, term_tokens

def dictionary_columns(kind: str) -> list[str]:
    """Column names of a dictionary of ``kind`` (query, doc, cate or brand), without ``pt``."""
    return ["raw_type", "raw_info", f"raw_{kind}", f"term_{kind}", f"tw_{kind}"]


def no_line_breaks(c: str):
    """A text that exports as one tab-separated field: no tab and no line break."""
    return ~F.col(c).rlike("[\t\n\r]")


def weight_terms(docs: DataFrame, term_col: str, weight_col: str, group: list[str], keys: list[str]) -> DataFrame:
    """Adds ``weight_col``: tf-idf weights of each distinct term, summing to 1.

    ``docs`` holds distinct texts identified by ``keys``; ``group`` names the
    columns that define one corpus (for example ``pt`` and ``raw_type``).
    A text without terms gets ``{}``.
    """
    ident = list(dict.fromkeys([*keys, *group]))
    tokens = docs.select(*ident, F.posexplode(F.split(F.col(term_col), " ")).alias("_pos", "_term")).where(
        F.col("_term") != ""
    )
    per_term = tokens.groupBy(*ident, "_term").agg(F.count(F.lit(1)).alias("_tf"), F.min("_pos").alias("_first"))
    df_counts = per_term.groupBy(*group, "_term").agg(F.count(F.lit(1)).alias("_df"))
    # One row per corpus (day and type), so at most a few hundred rows: broadcast by construction.
    n_docs = docs.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    scored = per_term.join(df_counts, [*group, "_term"]).join(F.broadcast(n_docs), group)
    scored = scored.withColumn(
        "_w", F.col("_tf") * (F.lit(1.0) + F.log((F.col("_n") + 1) / (F.col("_df") + 1)))
    )
    packed = scored.groupBy(*keys).agg(
        F.sum("_w").alias("_total"),
        F.array_sort(F.collect_list(F.struct("_first", "_term", "_w"))).alias("_terms"),
    )
    text = F.to_json(
        F.map_from_arrays(
            F.transform(F.col("_terms"), lambda t: t["_term"]),
            F.transform(F.col("_terms"), lambda t: F.round(t["_w"] / F.col("_total"), 6)),
        )
    )
    weights = packed.select(*keys, text.alias(weight_col))
    return docs.join(weights, keys, "left").select(
        *docs.columns, F.coalesce(F.col(weight_col), F.lit("{}")).alias(weight_col)
    )


def segmented(docs: DataFrame, raw_col: str, term_col: str) -> DataFrame:
    return docs.withColumn(term_col, segment_terms(raw_col))


def query_dictionary_rows(keyword_days: DataFrame) -> DataFrame:
    """Query dictionary from per-day keyword impressions: one row per (day, keyword).

    Keeps keywords whose lower case is not ``null`` and that export as one
    field (no tab or line break).
    """
    words = (
        keyword_days.select("pt", F.col("key_word").alias("raw_query"))
        .where(usable_text("raw_query") & no_line_breaks("raw_query"))
        .distinct()
    )
    rows = words.select("pt", F.lit("1").alias("raw_type"), F.lit("1").alias("raw_info"), "raw_query")
    rows = segmented(rows, "raw_query", "term_query")
    return weight_terms(rows, "term_query", "tw_query", ["pt", "raw_type"], ["pt", "raw_query"])


def title_dictionary_rows(product: DataFrame) -> DataFrame:
    """Product-title dictionary: active products' usable titles, one row per (day, info, title)."""
    active = product.where((F.col("status") == 1) & usable_text("title") & no_line_breaks("title"))
    rows = active.select(
        "pt",
        F.lit("3").alias("raw_type"),
        F.concat_ws("_", F.col("id").cast("string"), F.col("cid").cast("string")).alias("raw_info"),
        F.col("title").alias("raw_doc"),
    ).distinct()
    rows = segmented(rows, "raw_doc", "term_doc")
    return weight_terms(rows, "term_doc", "tw_doc", ["pt", "raw_type"], ["pt", "raw_info", "raw_doc"])


def category_dictionary_rows(category: DataFrame, day: int) -> DataFrame:
    """Category-name dictionary of one snapshot: active nodes with usable names, any level."""
    active = category.where((F.col("status") == 1) & usable_text("name") & no_line_breaks("name"))
    rows = active.select(
        F.lit(day).cast("bigint").alias("pt"),
        F.lit("2").alias("raw_type"),
        F.concat_ws("_", F.col("id").cast("string"), F.col("cate_type").cast("string")).alias("raw_info"),
        F.col("name").alias("raw_cate"),
    ).distinct()
    rows = segmented(rows, "raw_cate", "term_cate")
    return weight_terms(rows, "term_cate", "tw_cate", ["pt", "raw_type"], ["pt", "raw_info", "raw_cate"])


def brand_dictionary_rows(brand: DataFrame, day: int) -> DataFrame:
    """Brand-name dictionary of one snapshot: whole names, aliases unsplit, no status test."""
    usable = brand.where(usable_text("name") & no_line_breaks("name"))
    rows = usable.select(
        F.lit(day).cast("bigint").alias("pt"),
        F.lit("4").alias("raw_type"),
        F.concat_ws("_", F.col("id").cast("string"), F.col("type").cast("string")).alias("raw_info"),
        F.col("name").alias("raw_brand"),
    ).distinct()
    rows = segmented(rows, "raw_brand", "term_brand")
    return weight_terms(rows, "term_brand", "tw_brand", ["pt", "raw_type"], ["pt", "raw_info", "raw_brand"])


def term_document_frequency(dictionary: DataFrame) -> DataFrame:
    """Per (day, term): documents containing it and documents that day.

    A document is one (day, keyword) row; its terms are the space-separated
    tokens of ``term_query``.
    """
    docs = dictionary.select("pt", "raw_query", "term_query")
    # One row per dictionary day: broadcast by construction.
    n_docs = docs.groupBy("pt").agg(F.count(F.lit(1)).alias("n_docs"))
    terms = docs.select("pt", "raw_query", F.explode(F.array_distinct(F.split("term_query", " "))).alias("term")).where(
        F.col("term") != ""
    )
    df = terms.groupBy("pt", "term").agg(F.count(F.lit(1)).alias("df"))
    return df.join(F.broadcast(n_docs), "pt").select("pt", "term", "df", "n_docs")


__all__ = [
    "brand_dictionary_rows",
    "category_dictionary_rows",
    "dictionary_columns",
    "query_dictionary_rows",
    "term_document_frequency",
    "term_tokens",
    "title_dictionary_rows",
    "weight_terms",
]
