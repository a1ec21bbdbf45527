"""Which steps of a run are finished, so that a run that stopped can go on where it was."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SCHEMA = "run_day long, run long, step string"
END = "end"


@dataclass
class RunJournal:
    """The runs of one day, stored as one small file for each finished step.

    Opening it continues the newest run unless that reached its end, else it starts a
    new one.  One run at a time may use it.
    """

    spark: SparkSession
    path: str
    run_day: int
    finished: set[str] = field(default_factory=set)
    run: int = 0

    def __post_init__(self) -> None:
        try:
            rows = self.spark.read.schema(SCHEMA).json(self.path).where(f"run_day = {self.run_day}").collect()
        except AnalysisException:
            rows = []
        if rows:
            self.run = max(r.run for r in rows)
            self.finished = {r.step for r in rows if r.run == self.run}
            if END in self.finished:
                self.run, self.finished = self.run + 1, set()

    def finish(self, step: str) -> None:
        """Notes a step whose tables are complete."""
        entry = self.spark.createDataFrame([(self.run_day, self.run, step)], SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.path)
        self.finished.add(step)
