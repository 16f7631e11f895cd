"""Stored counts that grow by what a run adds, merged by level.

A job that rewrites all its totals in every run does ever more work for the
same news. Here each run writes only the counts it adds. After every
``fan_out`` runs their tables are merged into one of the next level, after
``fan_out`` of those into one of the level above, and so on. Totals are summed
when they are read, from a few tables of each level. No table is ever changed,
so the totals after any earlier run, and the changes between two runs, can be
read as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changepulse.sources.state import JobState


class CountLevels:
    """Counts of a job, kept in its state as tables ``name-0``, ``name-1`` and so on.

    ``schema`` lists the key columns, which are never null, and then ``n BIGINT``.
    """

    def __init__(self, state: JobState, name: str, schema: str, fan_out: int = 8):
        self.state, self.name, self.schema, self.fan_out = state, name, schema, fan_out
        self.keys = [column.split()[0] for column in schema.split(", ")][:-1]

    def _summed(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.keys).agg(F.sum("n").alias("n"))

    def _blocks(self, since: int, until: int) -> list[tuple[int, int]]:
        """The fewest stored tables that cover the runs after ``since`` up to ``until``: level and last run of each."""
        blocks = []
        while until > since:
            level, width = 0, 1
            while until % (width * self.fan_out) == 0 and until - width * self.fan_out >= since:
                level, width = level + 1, width * self.fan_out
            blocks.append((level, until))
            until -= width
        return blocks

    def _rows(self, since: int, until: int) -> DataFrame:
        blocks = self._blocks(since, until)
        if not blocks:
            return self.state.spark.createDataFrame([], self.schema)
        attempts = self.state.attempts([run for _, run in blocks])
        paths = [f"{self.state.folder}/{self.name}-{level}/attempt={attempts[run]}" for level, run in blocks]
        return self.state.spark.read.schema(self.schema).parquet(*paths)

    def add(self, attempt: str, added: DataFrame) -> DataFrame:
        """Write the counts that the run of ``attempt`` adds, and the merged levels it completes; returns the former."""
        run, level, width = self.state.run + 1, 0, 1
        merged = written = self.state.write(attempt, f"{self.name}-0", added.select(*self.keys, "n"))
        while run % (width * self.fan_out) == 0:
            level, width = level + 1, width * self.fan_out
            merged = self.state.write(attempt, f"{self.name}-{level}",
                                      self._summed(self._rows(run - width, run - width // self.fan_out).unionByName(merged)))
        return written

    def grown(self, added: DataFrame) -> DataFrame:
        """New totals of the keys in ``added``, before the run that adds them is committed."""
        earlier = self._rows(0, self.state.run).join(added.select(*self.keys), self.keys, "left_semi")
        return self._summed(earlier.unionByName(added))

    def totals(self, run: int | None = None) -> DataFrame:
        """Counts after committed run number ``run`` (from 1; default: the latest)."""
        return self._summed(self._rows(0, self.state.run if run is None else run))

    def changes(self, since: int, until: int) -> DataFrame:
        """The keys whose count differs after run ``until`` from that after run ``since``: ``n_before``, ``n_after``."""
        if not 0 <= since <= until <= self.state.run:
            raise ValueError(f"runs {since} to {until} are not among the {self.state.run} stored ones")
        added = self._rows(since, until)
        before = self._rows(0, since).join(added.select(*self.keys), self.keys, "left_semi")
        both = (before.select(*self.keys, F.col("n").alias("n_before"), F.lit(0).alias("n"))
                .unionByName(added.select(*self.keys, F.lit(0).cast("long").alias("n_before"), "n")))
        return (both.groupBy(*self.keys).agg(F.sum("n_before").alias("n_before"), F.sum("n").alias("_added"))
                .where("_added != 0").select(*self.keys, "n_before", (F.col("n_before") + F.col("_added")).alias("n_after")))

    def history(self) -> DataFrame:
        """What each run added: the keys, ``run``, ``n_added``, and ``n``, the total after that run."""
        runs = self.state.committed_attempts()
        rows = (self.state.spark.read.schema(f"{self.schema}, attempt STRING").parquet(f"{self.state.folder}/{self.name}-0")
                .join(runs, "attempt"))
        total = F.sum("n").over(Window.partitionBy(*self.keys).orderBy("run"))
        return rows.select("run", *self.keys, F.col("n").alias("n_added"), total.alias("n"))
