"""Intermediate results, written to the cluster's shared checkpoint folder so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from vasculum.sources import files

_run_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_table_folders: WeakKeyDictionary[DataFrame, files.UniqueFolder] = WeakKeyDictionary()
_working_tables: ContextVar[set[DataFrame]] = ContextVar("working_tables")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without one."""
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in this application's scratch folder, which is deleted when the application ends."""
    return _new_scratch_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so that it is computed only once.

    This truncates the lineage, enables column pruning downstream, and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    folder = _new_scratch_folder(spark)
    rows.write.parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _table_folders[materialized_df] = folder
    _working_tables.get(set()).add(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``; they must not be read afterwards. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.remove()


@contextmanager
def working_tables() -> Iterator[set[DataFrame]]:
    """Track the tables materialized in a block, and release those still in the set on exit, even after an error."""
    token = _working_tables.set(tracked_tables := set())
    try:
        yield tracked_tables
    finally:
        _working_tables.reset(token)
        release(*tracked_tables)


def self_cleaning[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to delete its intermediate tables, keeping only its result in scratch space.

    The result is materialized unless the function already did so, and the other tables are then released. Tables
    passed to the function or created by other threads are not affected.
    """

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with working_tables() as tracked_tables:
            df = compute(*args, **kwargs)
            result_df = df if df in tracked_tables else materialize(df)
            tracked_tables.remove(result_df)
        _working_tables.get(set()).add(result_df)
        return result_df

    return wrapper


def _new_scratch_folder(spark: SparkSession) -> files.UniqueFolder:
    context = spark.sparkContext
    if context not in _run_folders:
        _run_folders[context] = files.create_temporary_folder(
            spark, get_checkpoint_folder(spark)
        )
    return files.UniqueFolder(spark, _run_folders[context])
