"""Input partitioning for aggregations that use fixed-size sketches."""

from pyspark.sql import DataFrame

_MAX_SKETCHING_TASKS = 8192


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce the input to a bounded number of partitions.

    Each task produces a sketch of a few hundred kilobytes per group, and one task merges a group's
    sketches. With a task for every file split, that merge would grow with the table.
    """
    return df.coalesce(_MAX_SKETCHING_TASKS)
