"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hemline.sources.files import FILE_SIZE_OPTIONS, Location, ManagedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_JOBS = 8

_LOCAL_FOLDERS: dict[str, str] = {}
_LOCAL_FOLDER_LOCK = Lock()

_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
# Folders of the intermediate tables created by the innermost active ``materialize_result`` call.
_WORKING_FOLDERS: ContextVar[list[ManagedFolder]] = ContextVar("working_folders")

Key = TypeVar("Key")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_or_create_local_folder(spark)


def _get_or_create_local_folder(spark: SparkSession) -> Location:
    """Return the local application's temporary folder, which is deleted on exit."""
    with _LOCAL_FOLDER_LOCK:
        app_id = spark.sparkContext.applicationId
        if app_id not in _LOCAL_FOLDERS:
            path = f"file:{tempfile.gettempdir()}/hemline-{uuid4().hex}"
            ManagedFolder(Location(spark, path)).remove_at_exit()
            _LOCAL_FOLDERS[app_id] = path
    return Location(spark, _LOCAL_FOLDERS[app_id])


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Resolve ``output_dir``, defaulting to a new subfolder of the shared folder."""
    if output_dir is not None:
        return Location.of(spark, output_dir)
    return get_shared_folder(spark) / f"hemline-output-{uuid4().hex}"


def materialize(
    rows: DataFrame, *partitions: str, dictionary: bool = True
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table that survives executor loss, and read it back.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer size
    statistics. It is kept until it is released or the application exits. Disable ``dictionary``
    encoding to write high-cardinality data faster.
    """
    spark = rows.sparkSession
    location = get_shared_folder(spark) / f"hemline-work-{uuid4().hex}"
    folder = ManagedFolder(location)
    folder.remove_at_exit()
    _WORKING_FOLDERS.get([]).append(folder)
    table_path = (location / "rows").path
    encoding_options = {} if dictionary else {"parquet.enable.dictionary": "false"}
    rows.write.options(**FILE_SIZE_OPTIONS, **encoding_options).partitionBy(
        *partitions
    ).parquet(table_path)
    materialized_df = spark.read.schema(rows.schema).parquet(table_path)
    _TABLE_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for table in tables:
        if folder := _TABLE_FOLDERS.pop(table, None):
            folder.remove()


def materialize_result(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute_fn`` and delete the intermediate tables it created."""
    working_folders = []
    token = _WORKING_FOLDERS.set(working_folders)
    try:
        df = compute_fn()
    finally:
        _WORKING_FOLDERS.reset(token)
    materialized_df = materialize(df)
    for folder in working_folders:
        folder.remove()
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave executors idle.

    If one fails, pending actions are cancelled and the error is raised once running ones finish.
    """
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    try:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
