"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are not stored in executor memory or on local disk, so they survive executor loss.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from starworks.schemas import to_storage_schema
from starworks.sources.folders import Folder, literal_path


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused scratch path whose contents are deleted when the application exits."""
    return f"{create_scratch_folder(spark).path}/scratch"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty scratch folder that is deleted when the application exits."""
    scratch_root = Folder(spark, _get_scratch_root(spark))
    return Folder(spark, f"{scratch_root.path}/{scratch_root.draft_until_exit()}")


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order.

    Avoid this for iterative joins: a checkpoint retains its plan's size estimate, and multiplying
    those estimates soon takes longer than the joins themselves.
    """
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def _round_trip_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    # Without dictionary encoding, files are faster to write and closer to their in-memory size.
    rows.write.option("parquet.enable.dictionary", False).options(**options).parquet(
        path
    )
    return rows.sparkSession.read.schema(to_storage_schema(rows.schema)).parquet(
        literal_path(path)
    )


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet files that are deleted when the application exits.

    Unlike a checkpoint, this allows column pruning and gives the join planner accurate sizes.
    """
    return _round_trip_parquet(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Like :func:`materialize_to_parquet`, but clean up on exit so streams don't accumulate files.

    ``options`` are passed to the Parquet writer.
    """
    scratch_root = Folder(rows.sparkSession, _get_scratch_root(rows.sparkSession))
    with scratch_root.draft() as staging_dir:
        yield _round_trip_parquet(
            rows, f"{scratch_root.path}/{staging_dir}/rows", **options
        )


@contextmanager
def passes() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages each iteration's DataFrame and deletes the previous one."""
    with ExitStack() as previous:

        def stage(rows: DataFrame) -> DataFrame:
            with ExitStack() as current:
                staged_df = current.enter_context(staged(rows))
                previous.close()
                previous.push(current.pop_all())
            return staged_df

        yield stage


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in a ``with`` block.

    Shuffle files otherwise remain until garbage collection and accumulate in long-running jobs.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
