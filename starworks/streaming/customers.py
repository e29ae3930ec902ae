"""Maintain the SCD Type 1 customer dimension from the change stream."""

from datetime import datetime

from pyspark.sql import DataFrame

from starworks.plans.customers import load_dim_customers
from starworks.plans.silver import clean_customers
from starworks.sources.merged import MergedTable
from starworks.sources.tables import CommitMarker, Snapshot
from starworks.streaming.batches import run_batches


def maintain_dim_customers(
    bronze_df: DataFrame, dimension: MergedTable, run_time: datetime
) -> Snapshot:
    """Upsert each bronze customer micro-batch; replayed batches assign no new surrogate keys."""

    def upsert_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        load_dim_customers(batch_df, dimension, run_time, marker)

    return run_batches(clean_customers(bronze_df), dimension, upsert_batch)
