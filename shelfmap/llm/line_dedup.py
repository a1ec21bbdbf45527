"""Dropping repeated lines with levelled sorted runs of line hashes.

``LineRuns`` remembers every line seen so far. Its runs are tables of (line hash,
first document), bucketed and sorted by hash, and no two runs share a hash. A new
batch is merge-anti-joined with each run; what is left is new and becomes a run of
the first level. When a level holds ``fanout`` runs, they are merged into one run
of the next level, so a batch meets few runs however many batches came before.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmap.llm.tables import evaluated_once, in_small_batches, stored
from shelfmap.llm.text import SPACES
from shelfmap.sources.store import fresh_store

MIN_CHARS = 10
BATCHES = 4
FANOUT = 3
HASH = ["high", "low"]
NO_ID = 2**63 - 1


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z lower-cased; None when it is short."""
    line = line.strip(SPACES)
    if len(line) < MIN_CHARS or (len(line) < 4 * MIN_CHARS and len(line.decode()) < MIN_CHARS):
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc, high, low): the distinct line hashes of each document."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
                found = {line_key(x) for x in (text.as_py() or "").encode().split(b"\n")} - {None}
                ids += [doc] * len(found)
                keys += found
            halves = np.frombuffer(b"".join(keys), ">i8").astype(np.int64).reshape(-1, 2)
            yield pa.record_batch({"doc": pa.array(ids, pa.int64()), "high": halves[:, 0], "low": halves[:, 1]})

    return in_small_batches(docs).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text").mapInArrow(lines, "doc long, high long, low long")


class LineRuns:
    """Line hashes of all batches added so far, on shared storage."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark = spark
        self.fanout = fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.store = fresh_store(spark, "line-runs")
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = rows.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
        writer.option("path", self.store.path(name)).saveAsTable(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(self.spark.table(name))
        # Only the catalogue forgets the run; its files stay and are read from here on.
        self.spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of (doc, high, low); its documents come after those of earlier batches."""
        new = lines.groupBy(*HASH).agg(F.min("doc").alias("first_doc"))
        for run in chain(*self.levels):
            new = new.join(run, HASH, "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            level += 1
            self._write(reduce(DataFrame.unionByName, full), level)

    def owners(self) -> DataFrame:
        """(high, low, first_doc): the first document of every line."""
        return reduce(DataFrame.unionByName, chain(*self.levels))


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]))
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without the lines whose hash is listed."""
    out, n_lines, n_dropped = [], [], []
    for text, keys in zip(texts, dropped):
        lines = (text.as_py() or "").encode().split(b"\n")
        gone = set(keys.as_py() or ())
        kept = [x for x in lines if line_key(x) not in gone] if gone else lines
        out.append(b"\n".join(kept))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(kept))
    arrays = [pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
    return pa.StructArray.from_arrays(arrays, ["text", "n_lines", "n_dropped"])


text_without = evaluated_once(without_lines)


def repeated_lines(docs: DataFrame, batches: int = BATCHES, fanout: int = FANOUT) -> DataFrame:
    """(doc, dropped): for each document, hashes of the lines that an earlier document holds.

    Documents enter the runs in ``batches`` ranges of ``doc_id``, as they would
    arrive day by day.
    """
    spark = docs.sparkSession
    lines = stored(document_lines(docs), "lines")
    bounds = lines.select(F.percentile_approx("doc", [k / batches for k in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(bounds)), None]
    runs = LineRuns(spark, fanout)
    for low, high in zip(edges, edges[1:]):
        batch = lines if low is None else lines.where(F.col("doc") > low)
        runs.add(batch if high is None else batch.where(F.col("doc") <= high))
    key = F.concat(*[F.unhex(F.lpad(F.hex(c), 16, "0")) for c in HASH])
    return (
        lines.join(runs.owners(), HASH)
        .where("doc > first_doc")
        .groupBy("doc")
        .agg(F.collect_list(key).alias("dropped"))
    )


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without repeated lines, as struct ``row``, with ``n_lines`` (before) and ``n_dropped``.

    A line is compared without outer white space and with A-Z lower-cased. If it has
    at least 10 characters and two documents hold it, only the document with the
    smallest ``doc_id`` keeps it, as often as it had it. A null text is one empty
    line. Rows with the same ``doc_id`` are one document; those without come last
    and are one document. Other columns stay as they are, whatever their names.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"))
    kept = rows.join(repeated_lines(docs), "doc", "left").select("row", text_without("row.text", "dropped").alias("new"))
    return kept.select(F.col("row").withField("text", F.col("new.text")).alias("row"), "new.n_lines", "new.n_dropped")
