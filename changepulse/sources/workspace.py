"""Where jobs keep their outputs, checkpoints and state.

On a cluster this must be a folder every executor can reach. It is taken, in
order, from an explicit argument and from the session's
``spark.checkpoint.dir``. Only a session on one machine falls back to its
warehouse folder; on a cluster a missing setting is an error. Each run that is not given a fixed
location writes into a fresh sub-folder, so no run overwrites another's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# The folders that stage() made in this process, by the table it returned; no other folder is ever removed.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary: ContextVar[list[DataFrame] | None] = ContextVar("temporary", default=None)


def shared_root(spark: SparkSession, location: str | None = None) -> str:
    """Shared base folder for job outputs."""
    if location:
        return location.rstrip("/")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors reach")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/changepulse"


def new_run_folder(spark: SparkSession, job: str, location: str | None = None) -> str:
    """A folder name no earlier run has used, under the shared base folder."""
    return f"{shared_root(spark, location)}/{job}-{uuid.uuid4().hex}"


def stage(df: DataFrame, location: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table and read it back.

    Used where a plan reads the same derived rows twice (a table of block
    totals and the rows themselves) and the input is expensive to decode.
    The table goes to a fresh folder under the shared checkpoint folder, so
    both readers - and any task retried after a lost executor - read the
    files instead of decoding the input again. (An RDD checkpoint of an
    uncached plan would compute it twice: once to count, once to write.)
    The table stays until :func:`drop_staged` or the end of a
    :func:`temporary_tables` block removes it.
    """
    spark = df.sparkSession
    folder = f"{shared_root(spark, location)}/staged/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    if (tables := _temporary.get()) is not None:
        tables.append(table)
    return table


def drop_staged(table: DataFrame) -> None:
    """Remove the files of a table that :func:`stage` returned; plans that read it cannot run any more."""
    folder = _folders.pop(table, None)
    if folder is None:
        return
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove all tables staged inside the block when it ends.

    Queries return plans that still read their staged tables, so write or
    collect a result inside the block::

        with temporary_tables():
            late_cutoff_counts(spark, folder).write.parquet(target)
    """
    tables: list[DataFrame] = []
    before = _temporary.set(tables)
    try:
        yield
    finally:
        _temporary.reset(before)
        for table in tables:
            drop_staged(table)
