"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickflow.config import new_work_dir
from tickflow.sources.paths import remove_folder
from tickflow.sources.sinks import write_and_reload
from tickflow.sources.tables import table_path

#: Folders that the innermost open block of ``temporary_tables`` removes at its end.
_temporary: ContextVar[list[str] | None] = ContextVar("_temporary", default=None)


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Later steps read the written rows: they neither repeat the work nor depend
    on the executors that did it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    made = _temporary.get()
    if made is not None:
        made.append(path)
    return write_and_reload(spark, df, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Remove the tables that ``stored`` writes within this block when it ends.

    The block gets a function like ``stored`` whose tables outlive it. Rows that are
    needed later must go through that function, as others can't be computed any more.
    """
    outer, made = _temporary.get(), []

    def keep(df: DataFrame, name: str) -> DataFrame:
        inner = _temporary.set(outer)
        try:
            return stored(df, name)
        finally:
            _temporary.reset(inner)

    before = _temporary.set(made)
    try:
        yield keep
    finally:
        _temporary.reset(before)
        for path in made:
            remove_folder(spark, path)
