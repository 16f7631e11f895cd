"""Versioned job state in a shared folder: positions, counts and other tables.

A job that resumes (windowed counts, word count, topic copy) keeps its state
as Parquet tables under one folder. Each run writes complete new versions of
its tables into fresh ``attempt=<id>`` sub-folders and then appends one row
to the ``commits`` log. Readers take the tables of the latest committed run,
so a run that dies half-way leaves only unreferenced files behind, and a
rerun starts again from the last commit: nothing is counted twice or lost.
Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_LOG_SCHEMA = "attempt STRING, committed_at TIMESTAMP, run BIGINT"


class JobState:
    """State tables of one job, versioned by committed run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._latest = self._read_latest()

    def _read_latest(self) -> tuple[int, str] | None:
        try:
            log = self.spark.read.schema(COMMIT_LOG_SCHEMA).parquet(f"{self.folder}/commits")
            row = log.orderBy(F.col("run").desc()).limit(1).collect()
        except AnalysisException:
            return None
        return (row[0]["run"], row[0]["attempt"]) if row else None

    @property
    def run(self) -> int:
        """Number of the latest committed run; 0 before the first commit."""
        return self._latest[0] if self._latest else 0

    def read(self, name: str, schema: str) -> DataFrame:
        """Table ``name`` as of the latest committed run; empty before the first commit."""
        if self._latest is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}/attempt={self._latest[1]}")

    def begin(self) -> str:
        """Start a run: returns the id of its attempt folder."""
        return uuid.uuid4().hex

    def write(self, attempt: str, name: str, df: DataFrame) -> DataFrame:
        """Write table ``name`` of an attempt and return it as written.

        Later steps of the run read the written table, which cuts the lineage
        and keeps the raw input from being scanned again.
        """
        path = f"{self.folder}/{name}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, attempt: str) -> int:
        """Record the attempt as the next committed run; returns the run number.

        Every run has its own folder in the log. If another job has committed
        this run in the meantime, the write fails and the attempt stays unused.
        """
        run = self.run + 1
        (self.spark.range(0, 1, 1, 1).select(F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed_at"))
         .write.mode("errorifexists").parquet(f"{self.folder}/commits/run={run}"))
        self._latest = (run, attempt)
        return run

    def commit(self, tables: dict[str, DataFrame]) -> int:
        """Write new versions of ``tables``, then record the run; returns the run number."""
        attempt = self.begin()
        for name, df in tables.items():
            self.write(attempt, name, df)
        return self.finish(attempt)

    def attempts(self, runs: list[int]) -> dict[int, str]:
        """The committed attempt of each of a few ``runs``."""
        return dict(self.committed_attempts().where(F.col("run").isin(runs)).select("run", "attempt").collect())

    def read_all(self, name: str, schema: str) -> DataFrame:
        """The rows of table ``name`` of every committed run; empty before the first commit."""
        if self._latest is None:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, attempt STRING").parquet(f"{self.folder}/{name}")
        return rows.join(self.committed_attempts().select("attempt"), "attempt", "left_semi").drop("attempt")

    def committed_attempts(self) -> DataFrame:
        """``run, attempt`` of every committed run."""
        try:
            return self.spark.read.schema(COMMIT_LOG_SCHEMA).parquet(f"{self.folder}/commits").select("run", "attempt")
        except AnalysisException:
            return self.spark.createDataFrame([], "run BIGINT, attempt STRING")
