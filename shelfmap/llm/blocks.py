"""Exact counts of hashed strings over all documents, asked and answered in blocks.

A block holds a few megabytes of documents and is stored once, bucketed by its id.
Each block asks for its distinct values, with their number in the block, in as many
parts as the value's leading bits say. Each part adds up what all blocks hold and
answers every block that asked. So a value shared by a third of all documents costs
one entry for each block, not for each document, and no text is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmap.llm.tables import in_small_batches, stored
from shelfmap.sources.store import fresh_store

BLOCK_BYTES = 3 << 20
# A part adds up about as many values as this many blocks hold.
PART_BLOCKS = 8
SENT_BYTES = 5
WHOLE_BYTES = 8
# From texts and what is known of their block to distinct values, ascending, and the number of each.
# A third array may hold 16 further bits that tell values apart.
Ask = Callable[[pa.Array, bytes], tuple[np.ndarray, ...]]


@dataclass
class Counted:
    """A block with its distinct values and their numbers over all blocks."""

    block: int
    ids: pa.Array
    texts: pa.Array
    known: bytes
    values: np.ndarray
    totals: np.ndarray


def pack(values: np.ndarray, bits: int, size: int = SENT_BYTES) -> bytes:
    """The ``size`` bytes of each value that follow its first ``bits`` bits.

    All first bytes come first, then all second ones: alike bytes lie together, so that
    the shuffle compresses them.
    """
    return (values << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpack(data: bytes, size: int = SENT_BYTES) -> np.ndarray:
    wide = np.zeros((len(data) // size, 8), np.uint8)
    wide[:, 8 - size :] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return wide.view(">u8").ravel().astype(np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in as many bytes as the largest needs, which the first byte says; alike bytes lie together."""
    size = max(1, (int(counts.max()).bit_length() + 7) // 8)
    return bytes([size]) + counts.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpack_counts(data: bytes) -> np.ndarray:
    size = data[0]
    wide = np.zeros(((len(data) - 1) // size, 8), np.uint8)
    wide[:, :size] = np.frombuffer(data, np.uint8, offset=1).reshape(size, -1).T
    return wide.view("<i8").ravel()


def numbered(values: np.ndarray, more: np.ndarray | None) -> np.ndarray:
    """A number for each entry, equal for equal (value, more)."""
    _, place = np.unique(values, return_inverse=True)
    if more is not None:
        last = np.zeros(place.max() + 1, np.uint16)
        last[place] = more
        if (last[place] != more).any():
            return np.unique(np.stack([values, more.astype(np.uint64)], axis=1), axis=0, return_inverse=True)[1].ravel()
    return place


def runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Successive batches in tables of at least ``size`` bytes; the last may be smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if sum(x.num_rows for x in held):
        yield pa.Table.from_batches(held)


class Blocks:
    """The documents (doc_id, text) of a table in blocks on shared storage."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self.spark = docs.sparkSession
        self.parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"blocks_{uuid.uuid4().hex}"

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task, number = TaskContext.get().partitionId(), 0
            for rows in runs(batches, block_bytes):
                texts = rows["text"].combine_chunks().cast(pa.binary()).fill_null(b"")
                columns = {"ids": rows["doc_id"].combine_chunks(), "texts": texts}
                lists = {c: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for c, x in columns.items()}
                yield pa.record_batch({"block": pa.array([(task << 32) + number], pa.int64()), **lists})
                number += 1

        rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, "block long, ids array<long>, texts array<binary>")
        writer = rows.write.option("compression", "zstd").option("path", fresh_store(self.spark, "llm").path("blocks"))
        writer.bucketBy(self.parts, "block").saveAsTable(name)
        self.table = self.spark.table(name)
        # Only the catalogue forgets the table; its files stay, and ``self.table`` reads them.
        self.spark.sql(f"DROP TABLE {name}")
        # Values are dealt by so many leading bits: parts keep their size when the table grows.
        self.bits = max(1, (max(2 * self.parts, int(self.table.count() / PART_BLOCKS)) - 1).bit_length())

    def holding(self, ids: DataFrame) -> DataFrame:
        """(block, known): the places in each block of the documents whose ``doc_id`` is in ``ids``, for ``chosen``.

        Only ids are shuffled, so this is cheaper than to pick the documents before.
        """
        wanted = ids.select(F.col("doc_id").cast("long").alias("wanted"))
        held = self.table.select("block", F.posexplode("ids").alias("place", "id"))
        found = held.join(wanted, held["id"].eqNullSafe(wanted["wanted"]), "left_semi").groupBy("block").agg(F.sort_array(F.collect_list("place")).alias("places"))
        return stored(found.select("block", F.array_join(F.col("places").cast("array<string>"), " ").cast("binary").alias("known")), "places")

    def counted(self, ask: Ask, answer: Callable[[Counted], Iterator[pa.RecordBatch]], schema: str, known: DataFrame | None = None, sent_bytes: int = SENT_BYTES) -> DataFrame:
        """What ``answer`` makes of each block and the counts of the values that ``ask`` gives for it.

        ``known`` may hold (block, known), something about each block for both to use.
        ``sent_bytes`` says how many bytes tell the values of a part from one another: more
        where two values taken for one would change the result and not just its cost, up to
        ``WHOLE_BYTES`` for all 64 bits.
        """
        bits = self.bits
        sent_bytes = min(sent_bytes, (64 - bits + 7) // 8)
        blocks = self.table if known is None else self.table.join(known, "block", "left")

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k, (block, texts) in enumerate(zip(batch["block"], batch["texts"])):
                    values, counts, *more = ask(texts.values, known_of(batch, k))
                    parts, first = np.unique(values >> np.uint64(64 - bits), return_index=True)
                    spans = list(zip(parts.tolist(), first.tolist(), [*first[1:].tolist(), len(values)]))
                    yield pa.record_batch(
                        {
                            "part": pa.array([p for p, _, _ in spans], pa.int32()),
                            "block": pa.array([block.as_py()] * len(spans), pa.int64()),
                            "found": pa.array([pack(values[a:b], bits, sent_bytes) for _, a, b in spans], pa.binary()),
                            "more": pa.array([more[0][a:b].astype("<u2").tobytes() if more else None for _, a, b in spans], pa.binary()),
                            "counts": pa.array([pack_counts(counts[a:b]) for _, a, b in spans], pa.binary()),
                        }
                    )

        def add_up(table: pa.Table) -> pa.Table:
            found = [unpack(x.as_py(), sent_bytes) for x in table["found"]]
            counts = np.concatenate([unpack_counts(x.as_py()) for x in table["counts"]])
            more = None if table["more"].null_count else np.frombuffer(b"".join(table["more"].to_pylist()), "<u2")
            place = numbered(np.concatenate(found), more)
            totals = np.bincount(place, counts).astype(np.int64)[place]
            cuts = np.cumsum([len(x) for x in found])[:-1]
            return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array([pack_counts(x) for x in np.split(totals, cuts)], pa.binary())})

        def finish(own: pa.Table, answers: pa.Table) -> pa.Table:
            answers = answers.sort_by("part")
            totals = np.concatenate([np.zeros(0, np.int64), *map(unpack_counts, answers["totals"].to_pylist())])
            out = []
            for k in range(own.num_rows):
                texts, about = own["texts"][k].values, known_of(own, k)
                values = ask(texts, about)[0]
                out += answer(Counted(own["block"][k].as_py(), own["ids"][k].values, texts, about, values, totals))
            return pa.Table.from_batches(out)

        asked = blocks.drop("ids").mapInArrow(send, "part int, block long, found binary, more binary, counts binary")
        answered = asked.groupBy("part").applyInArrow(add_up, "block long, part int, totals binary")
        return blocks.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(finish, schema)


def chosen(values: pa.Array, known: bytes) -> pa.Array:
    """The ids or texts of a block at the places that ``Blocks.holding`` found."""
    return values.take(pa.array([int(x) for x in known.split()], pa.int64()))


def known_of(rows: pa.Table | pa.RecordBatch, k: int) -> bytes:
    return rows["known"][k].as_py() or b"" if "known" in rows.schema.names else b""
