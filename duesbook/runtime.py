"""Spark runtime utilities: session setup, table size estimates, shared scratch space and concurrent actions."""

import math
import re
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from duesbook.settings import SORT_ROWS_PER_TASK
from duesbook.sources import files

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Lets AQE skip the sorts by using a shuffled hash join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Incremental jobs reuse the same few hundred generated classes in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_ROW_EXPANDING_NODES = re.compile(
    r"^[ :+-]*(Generate|MapIn\w+|FlatMap\w+) ", re.MULTILINE
)
# A Parquet file can only be split at row group boundaries.
_MIN_ROW_GROUP_BYTES = 2**25

_scoped_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("scoped_folders")


def build_session(
    app_name: str = "duesbook", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a job's session. Master, memory and a cluster's partition count are left to ``spark-submit``."""
    conf = SparkConf().setAll(list((SESSION_DEFAULTS | (settings or {})).items()))
    spark = SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
    apply_conf_defaults(spark, single_machine_defaults(spark))
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Check whether the session runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def single_machine_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local mode defaults: one shuffle partition per core instead of Spark's 200. Empty on a cluster."""
    return (
        {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        if is_single_machine(spark)
        else {}
    )


def apply_conf_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply defaults for the config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def is_small(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast threshold. Does not trigger a job.

    The estimate is based on file sizes and ignores rows that ``explode`` or Python code may add, so such plans
    never count as small.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    within_threshold = (
        int(str(plan.stats().sizeInBytes()))
        <= _sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )
    return within_threshold and not _ROW_EXPANDING_NODES.search(plan.treeString())


def source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source tables of ``df``. Does not trigger a job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def has_split_per_core(df: DataFrame) -> bool:
    """Check whether the input files are large or numerous enough for one split per core. Does not trigger a job."""
    spark = df.sparkSession
    min_split_bytes = max(_sql_conf(spark).filesOpenCostInBytes(), _MIN_ROW_GROUP_BYTES)
    return (
        max(len(df.inputFiles()), source_bytes(df) // min_split_bytes)
        >= spark.sparkContext.defaultParallelism
    )


def _sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def task_count(df: DataFrame) -> int:
    """Return the partition count for a shuffle that AQE must not coalesce. Small tables get at most one per core."""
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_small(df)
        else num_partitions
    )


def sorting_task_count(df: DataFrame) -> int:
    """Return ``task_count``, increased if needed so that each task can sort in memory. Triggers a row count."""
    return max(
        task_count(df), math.ceil(df.count() / SORT_ROWS_PER_TASK.of(df.sparkSession))
    )


def repartition_if_small(df: DataFrame, like: DataFrame) -> DataFrame:
    """Rebalance ``df`` before expensive per-row work if its source, ``like``, is small enough for one task to read."""
    return df.hint("rebalance") if is_small(like) else df


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may fall back to the temp directory."""
    if (
        folder := spark.conf.get(CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if not is_single_machine(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return Path(tempfile.gettempdir()).resolve().as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under ``shared_folder``. It is deleted when the application or ``scratch_scope`` exits."""
    folder = files.TemporaryFolder(spark, shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so they don't accumulate in long-running jobs."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch space, where it survives executor loss, and read it back.

    This avoids recomputation and gives downstream joins accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and collect the aggregate ``metrics`` in the same job."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized_df, observation.get


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
