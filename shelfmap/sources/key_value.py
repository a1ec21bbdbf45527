"""Key-value tables that batches of rows update.

Each batch writes only its own keys, into a folder of its own.  Reading the table merges
the batches: of every key the row with the greatest turn counts.  Now and then the merged
state is written as a base, so that a read meets few batches.  A small log names the
folders that count; a folder enters it after it is complete, so a write that stopped
midway is never seen and no reader loses the files it reads.

The caller numbers the batches: a batch written again under its turn replaces itself, and
the table can be read as it stood after any turn.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

TURN = "_turn"
LOG_SCHEMA = "seq long, kind string, turn long, folder string"


def same_keys(left: DataFrame, right: DataFrame, keys: tuple[str, ...]):
    """Condition that all keys are equal; null equals null.  ``right`` has them as ``_key_<name>``."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[f"_key_{key}"])
    return condition


def keys_of(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The keys of ``df`` under the names that ``same_keys`` expects, beside its other columns."""
    return df.select(*[F.col(c).alias(f"_key_{c}") if c in keys else F.col(c) for c in df.columns])


@dataclass
class KeyValueTable:
    """A table below ``root`` with one row per ``keys``; null is a key like any other."""

    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    # Batches that a read merges before a new base is written.
    most_changes: int = 12

    def _log(self) -> list[Row]:
        """Every folder written so far, oldest first: a few small rows."""
        try:
            return sorted(self.spark.read.schema(LOG_SCHEMA).json(os.path.join(self.root, "log")).collect())
        except AnalysisException:
            return []

    def _enter(self, rows: DataFrame, kind: str, turn: int, log: list[Row]) -> None:
        folder = f"{kind}-{turn}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(os.path.join(self.root, folder))
        entry = self.spark.createDataFrame([(log[-1].seq + 1 if log else 0, kind, turn, folder)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(os.path.join(self.root, "log"))

    @staticmethod
    def _live(log: list[Row], upto: int | None) -> tuple[Row | None, list[Row]]:
        """What a read starts from, if anything, and the batches after it.

        That is the newest base, unless an earlier turn was written since, or the newest
        whole state that was put in place of everything before it.
        """
        log = [e for e in log if upto is None or e.turn <= upto]
        written = [e for e in log if e.kind != "base"]
        whole = max((e for e in log if e.kind == "whole"), key=lambda e: (e.turn, e.seq), default=None)
        current = [e for e in log if e.kind == "base" and not any(w.turn <= e.turn and w.seq > e.seq for w in written)]
        start = max([*current, *filter(None, [whole])], key=lambda e: (e.turn, e.seq), default=None)
        changes = {e.turn: e for e in written if e.kind == "change" and (start is None or e.turn > start.turn)}
        return start, list(changes.values())

    def holds(self, upto: int | None = None) -> bool:
        """Whether there is any batch up to turn ``upto``, or at all."""
        return any(upto is None or e.turn <= upto for e in self._log())

    def put(self, rows: DataFrame, turn: int) -> None:
        """Writes a batch; of rows with equal keys the one with the greatest values stays.

        The same turn replaces its earlier rows, and a key that it no longer holds gets
        back its value from before.  So an empty batch takes a turn back.
        """
        values = [c for c in rows.columns if c not in self.keys]
        unique = rows.groupBy(*self.keys).agg(F.max(F.struct(*values)).alias("_value")).select(*self.keys, "_value.*")
        self._enter(unique.withColumn(TURN, F.lit(turn).cast("long")), "change", turn, self._log())
        if len(self._live(self._log(), None)[1]) > self.most_changes:
            self.compact()

    def replace(self, rows: DataFrame, turn: int | None = None) -> None:
        """Puts ``rows``, one for each key, in place of everything up to ``turn``, by default all there is."""
        log = self._log()
        if turn is None:
            turn = max((e.turn for e in log), default=-1) + 1
        self._enter(rows.withColumn(TURN, F.lit(turn).cast("long")), "whole", turn, log)

    def state(self, upto: int | None = None) -> DataFrame:
        """One row per key, as the table stands after turn ``upto``, or now."""
        base, changes = self._live(self._log(), upto)
        if not changes:
            if base is None:
                raise ValueError(f"{self.root} holds no batch up to turn {upto}")
            return self._read([base])
        rows = self._read(changes, drop_turn=False)
        values = [c for c in rows.columns if c not in (*self.keys, TURN)]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), TURN).alias("_value")).select(*self.keys, "_value.*")
        if base is None:
            return newest
        untouched = self._read([base])
        changed = keys_of(rows.select(*self.keys), self.keys)
        return untouched.join(changed, same_keys(untouched, changed, self.keys), "left_anti").unionByName(newest)

    def _read(self, entries: list[Row], drop_turn: bool = True) -> DataFrame:
        rows = self.spark.read.parquet(*[os.path.join(self.root, e.folder) for e in entries])
        return rows.drop(TURN) if drop_turn else rows

    def compact(self) -> None:
        """Writes the merged state as a new base, sorted by key; batches stay readable turn by turn."""
        log = self._log()
        newest = max(e.turn for e in log)
        state = self.state().repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
        self._enter(state.withColumn(TURN, F.lit(newest).cast("long")), "base", newest, log)

    def unused(self) -> list[str]:
        """Folders that the current state no longer reads, for the storage system's own removal rules."""
        log = self._log()
        base, changes = self._live(log, None)
        used = {e.folder for e in [base, *changes] if e}
        return [os.path.join(self.root, e.folder) for e in log if e.folder not in used]
