"""Named queries over the document and embedding tables: (session, input folder) to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language_model,
    line_dedup,
    mixing,
    nearest,
    quality_rules,
    repeated_bytes,
    site_quality,
    toxicity,
    whitening,
)
from shelfmap.llm.tables import read_table


def line_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document had and lost as repeats, and the hash of what is left."""
    kept = line_dedup.dedup_lines(read_table(spark, folder, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("row.text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, votes and verdict of the quality rules for every document."""
    judged = quality_rules.judge(read_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "quality", "votes")


def bpe_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and hashes of its ids and of the decoded text."""
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from every document, beside its source's target."""
    mixed = mixing.mixed_sizes(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, after that of poor quality in the same chain."""
    labels = read_table(spark, folder, "labels").withColumn("poor", 1 - F.col("quality"))
    scores = toxicity.predict(read_table(spark, folder, "documents"), labels, ["poor", "toxic"])
    return scores.select("doc_id", "p_toxic", "p_poor", (F.col("p_toxic") >= 0.5).alias("toxic"))


def site_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its site and its section, and whether it is kept."""
    judged = site_quality.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("row.doc_id", "kept", "quality", "evidence", "section")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles of every document and the smallest document that near-duplicate links lead to."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the n-grams of the whole corpus predict each document."""
    return language_model.score(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest(read_table(spark, folder, "embeddings"))


def repeated_bytes_digest(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats long strings found elsewhere, and the hash of the rest."""
    cleaned = repeated_bytes.without_repeats(read_table(spark, folder, "documents"))
    counts = ["doc_id", "n_bytes", "n_removed", F.size("starts").cast("long").alias("n_spans")]
    return cleaned.select(*counts, F.sha2("kept", 256).alias("kept_sha256"), (F.col("n_removed") > 0).alias("repeats"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontamination.find(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, r: n + r["past"] - r["first"])
    return found.select("row.doc_id", "found.n_words", n_hit.alias("n_hit"), F.col("found.items").alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the main components of all of them; a ``deviation`` beyond 64 bits is null."""
    white = whitening.whiten(read_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
