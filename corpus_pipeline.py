"""A training corpus from raw documents: filter, deduplicate, mix and tokenise.

Each stage takes (session, documents, folder of the input tables) and returns a
DataFrame, which is written as Parquet and read again as the next stage's documents.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.llm import bpe, jaccard_join, line_dedup, mixing, site_quality
from shelfmap.llm.tables import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return site_quality.judge(docs, read_table(spark, folder, "labels")).where("kept").select("row.*")


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one holds; those left without text go.

    ``n_chars`` is counted anew for texts that lost lines.
    """
    kept = line_dedup.dedup_lines(docs).where("n_dropped = 0 OR trim(row.text) != ''")
    n_chars = F.when(F.col("n_dropped") > 0, F.length("row.text")).otherwise(F.col("row.n_chars"))
    return kept.select(F.col("row").withField("n_chars", n_chars).alias("row")).select("row.*")


def unique_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates.

    Documents are compared as they were before they lost lines: of a near copy only the
    lines with changes are left by now, which no longer look like the text they came from.
    Those that stay are then compared by the lines they still have: near copies among
    different menus and footers look alike only since these are gone.
    """
    unlike = jaccard_join.first_of_each(read_table(spark, folder, "documents"), docs)
    return jaccard_join.one_of_each(docs, stored(unlike, "unlike_documents"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line deduplication", unique_lines),
    ("near-duplicate join", unique_documents),
    ("source mix", mixed_sources),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
