"""Intermediate results, stored in the cluster's shared folder so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scentboard.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_paths_to_discard: ContextVar[list[str]] = ContextVar("to_discard")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _create_local_temp_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="scentboard-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return _create_local_temp_folder()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute a DataFrame once, write it to Parquet in the shared folder, and read it back.

    This truncates the lineage and gives the optimizer an accurate size for choosing join strategies.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    _paths_to_discard.get([]).append(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results no longer needed; ignore other DataFrames."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            _delete_path(df.sparkSession, path)


def _delete_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def materialize_with_metrics(
    df: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metrics), purpose), observation.get


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote inside the block.

    DataFrames created in the block may depend on them, so show or save those before it exits.
    """
    written_paths: list[str] = []
    token = _paths_to_discard.set(written_paths)
    try:
        yield
    finally:
        _paths_to_discard.reset(token)
        for path in written_paths:
            _delete_path(spark, path)


def materialize_tidily(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, and delete the intermediate tables that it wrote."""
    with discarding_intermediates(spark):
        result_df = materialize(compute(), purpose)
        path = _paths_to_discard.get().pop()
    _paths_to_discard.get([]).append(path)
    return result_df
