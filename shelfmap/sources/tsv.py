"""Tab-separated text exchange of dictionary rows.

Dictionaries are handed over as tab-separated lines of a fixed field count.
Export writes each row as one line with no quoting; reload keeps only lines
with exactly the expected number of fields, so a value with a tab or a line
break drops its row instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_tsv(df: DataFrame, path: str, columns: list[str], partition_by: str | None = None) -> None:
    """Write ``columns`` as tab-joined text lines; ``partition_by`` becomes folders.

    Rows are first dealt out by folder in tasks of even size: small folders
    share a task and a large one is written by several.
    """
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value")
    out = df.select(line, F.col(partition_by)) if partition_by else df.select(line)
    if partition_by:
        out = out.hint("rebalance", partition_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.text(path)


def parse_tsv(lines: DataFrame, columns: list[str], value: str = "value") -> DataFrame:
    """Split text lines on tabs, keeping only those with exactly ``len(columns)`` fields."""
    parts = F.split(F.col(value), "\t", -1)
    kept = lines.withColumn("_parts", parts).where(F.size("_parts") == len(columns))
    others = [c for c in lines.columns if c != value]
    return kept.select(*[F.col("_parts")[i].alias(c) for i, c in enumerate(columns)], *others)


def load_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read tab-separated text written by ``export_tsv``; folder partitions become columns."""
    return parse_tsv(spark.read.text(path), columns)
