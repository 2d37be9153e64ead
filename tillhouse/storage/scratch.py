"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.storage.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: WeakKeyDictionary = WeakKeyDictionary()
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    with _lock:
        if spark.sparkContext not in _application_folders:
            _application_folders[spark.sparkContext] = TemporaryFolder(
                spark, get_shared_folder(spark)
            )
        return _application_folders[spark.sparkContext]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, valid until the enclosing ``short_lived_scratch`` block or the application exits."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it doesn't accumulate in a long-running job."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, computes a shared input once, and gives the planner accurate size
    statistics, so that the result is broadcast if it is small and shuffled otherwise.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(**dfs: DataFrame) -> dict[str, DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    return run_concurrently(
        spark, {name: partial(materialize, df) for name, df in dfs.items()}
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get
