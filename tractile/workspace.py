"""Spark session setup, and shared storage for intermediate results and default outputs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Micro-batches and iterations repeat the same plans, so these settings let Spark reuse generated code.
SESSION_DEFAULTS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs require no specific configuration and also run in any other session."""
    builder = SparkSession.builder.appName("tractile").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, where all tasks share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tractile-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics over all its rows."""
    return _compute_metrics(materialize(df), metrics)


def materialize_as_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet. Prefer this to :func:`materialize` for many narrow rows or for column pruning."""
    path = path or new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize_as_parquet` wrapper for temporary DataFrames, and delete their files on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield lambda df: materialize_as_parquet(df, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        _delete_folder(spark, scratch_dir)


class IterationCheckpointer:
    """Materializes a loop's DataFrame on each iteration and deletes the previous iteration's files.

    Uses Parquet because a Spark checkpoint retains the plan's size estimate, which every join multiplies.
    After about twenty iterations, planning would be dominated by arithmetic on numbers with millions of digits.
    """

    def __init__(self):
        self._path: str | None = None

    def advance(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like :func:`materialize_with_metrics`, but invalidates the DataFrame returned by the previous call."""
        spark = df.sparkSession
        previous_path, self._path = self._path, new_scratch_path(spark, "pass")
        materialized_df = materialize_as_parquet(df, self._path)
        if previous_path:
            _delete_folder(spark, previous_path)
        return _compute_metrics(materialized_df, metrics)


class IncrementalAppender:
    """Accumulates rows across loop iterations without rewriting those from earlier iterations."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_path(spark, "journal")

    def add(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Append a DataFrame with the same schema as earlier ones. Return the appended rows and all rows so far."""
        appended_df = materialize_as_parquet(df, f"{self._folder}/{uuid.uuid4().hex}")
        return appended_df, df.sparkSession.read.schema(df.schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _delete_folder(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a directory that this run obtained from :func:`new_scratch_path`."""
    fs, path = resolve_hadoop_path(spark, scratch_dir)
    fs.delete(path, True)


def _compute_metrics(
    materialized_df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    return (
        materialized_df,
        materialized_df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict(),
    )


def execute_for_side_effects(df: DataFrame) -> None:
    """Execute a plan whose tasks write files, discarding its rows through the noop sink."""
    df.write.format("noop").mode("append").save()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster: the larger of default parallelism and shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across all cores ahead of work that is compute-intensive relative to the input size."""
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)
