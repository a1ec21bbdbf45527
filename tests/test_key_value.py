"""Key-value tables: batches write their own keys, replays and new bases change nothing."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from shelfmap.sources.key_value import KeyValueTable

SCHEMA = "key string, part int, value long"


def rows_of(df) -> dict:
    return {(r["key"], r["part"]): r["value"] for r in df.collect()}


def changes(table) -> dict:
    """Turn and modification times of every folder of the table."""
    return {f: os.stat(os.path.join(table.root, f)).st_mtime_ns for f in os.listdir(table.root) if f != "log"}


@pytest.mark.parametrize("most_changes", [2, 100])
def test_random_batches_end_like_a_dictionary(spark, scratch_dir, most_changes):
    """Repeated and late batches, null keys and null values, with and without new bases."""
    pick = random.Random(most_changes)
    table = KeyValueTable(spark, scratch_dir, ("key", "part"), most_changes)
    batches: dict[int, dict] = {}
    for turn in [3, 1, 4, 4, 2, 8]:
        batches[turn] = {(pick.choice(["a", "b", "c", None]), pick.randint(0, 2)): pick.choice([None, 1, 2, 3]) for _ in range(4)}
        table.put(spark.createDataFrame([(*k, v) for k, v in batches[turn].items()], SCHEMA), turn)
        for upto in {3, 8}:
            want = {k: v for t in sorted(batches) if t <= upto for k, v in batches[t].items()}
            if want:
                assert rows_of(table.state(upto)) == want
    bases = [f for f in os.listdir(scratch_dir) if f.startswith("base")]
    assert bool(bases) == (most_changes == 2)


def test_a_batch_writes_only_its_own_keys(spark, scratch_dir):
    table = KeyValueTable(spark, scratch_dir, ("key",))
    table.put(spark.range(1000).selectExpr("cast(id AS string) AS key", "id AS value"), 1)
    before = changes(table)
    table.put(spark.createDataFrame([("7", -1)], "key string, value long"), 2)
    after = changes(table)
    assert {f: t for f, t in after.items() if f in before} == before
    (new,) = set(after) - set(before)
    assert [r["key"] for r in spark.read.parquet(os.path.join(scratch_dir, new)).collect()] == ["7"]
    state = table.state()
    assert (state.count(), state.where("value = -1").count()) == (1000, 1)
    table.compact()
    assert table.state().exceptAll(state).isEmpty() and table.state().count() == 1000
    assert {os.path.basename(f) for f in table.unused()} == set(after)


def test_an_unfinished_write_is_not_seen_and_a_turn_can_be_taken_back(spark, scratch_dir):
    table = KeyValueTable(spark, scratch_dir, ("key",))
    one = spark.createDataFrame([("a", 1)], "key string, value long")
    table.put(one, 1)
    # A folder without a log entry is what a stop in the middle of a write leaves.
    one.withColumn("value", F.lit(5)).write.parquet(os.path.join(scratch_dir, "change-2-stopped"))
    assert table.state().first()["value"] == 1
    table.put(one.withColumn("value", F.lit(9).cast("long")), 2)
    assert table.state().first()["value"] == 9
    table.put(one.limit(0), 2)
    assert table.state().first()["value"] == 1
    with pytest.raises(ValueError):
        KeyValueTable(spark, scratch_dir + "/none", ("key",)).state()
