"""SCD Type 2 product dimension: validate new silver rows, stage them, and build versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from starworks.operators.expectations import (
    Rules,
    expect_all_or_drop,
    passes_all,
    compute_rule_metrics,
)
from starworks.operators.joins import lookup_join
from starworks.plans.star import PRODUCT_RULES, product_versions
from starworks.sources.files import MAX_FILES_PER_BATCH
from starworks.sources.merged import MergedTable
from starworks.sources.scratch import staged
from starworks.sources.tables import CommitMarker, Snapshot, Table
from starworks.streaming.batches import following, run_batches

STAGE_PARTITIONS = 16


def stage_products(
    silver: Table,
    staging: Table,
    rules: Rules = PRODUCT_RULES,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    num_partitions: int = STAGE_PARTITIONS,
) -> Snapshot:
    """Append new silver rows that pass all rules to the staging table.

    Rewrites of the silver table are skipped, but restatements propagate to staging. Violations are
    counted in the same pass and committed with the rows, so a restart neither loses nor
    double-counts them; see :func:`get_violation_counts`. If the staging table has a partition
    column, it is hash-partitioned by product ID, with ``num_partitions`` fixed by the first run.
    """
    num_partitions = staging.snapshot().counters.get("parts", num_partitions)

    def add_partition_column(df: DataFrame) -> DataFrame:
        partition_id = pmod(
            F.hash(col("product_id").cast("string")), lit(num_partitions)
        )
        return (
            df.withColumn(staging.partition_by, partition_id)
            if staging.partition_by
            else df
        )

    def append_valid_rows(batch_df: DataFrame, marker: CommitMarker) -> None:
        valid_df, violation_counts = expect_all_or_drop(batch_df, rules)
        staging.snapshot().append(
            add_partition_column(valid_df),
            marker,
            tally=violation_counts,
            parts=num_partitions,
        )

    with following(silver, staging, max_files_per_batch) as stream_df:
        staging.create(add_partition_column(stream_df).schema)
        current = run_batches(stream_df, staging, append_valid_rows)

    source = silver.snapshot()
    if marker := current.missed_restatement(source):
        metrics = dict(
            compute_rule_metrics(source.read(), rules)
            .select("rule_name", "failed")
            .collect()
        )
        restated_df = add_partition_column(source.read().filter(passes_all(rules)))
        return current.restate(
            restated_df,
            marker,
            parts=num_partitions,
            **{name: metrics[name] for name in rules},
        )
    return current


def get_violation_counts(
    staging: Snapshot, rules: Rules = PRODUCT_RULES
) -> dict[str, int]:
    """Return the number of silver rows that violated each rule."""
    return {name: staging.counters.get(name, 0) for name in rules}


def apply_product_changes(
    staging: Table,
    dimension: MergedTable,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> Snapshot:
    """Apply staged changes to the dimension, creating an empty one first if it does not exist.

    Each batch rebuilds the version history of its products from their staging partitions; no other
    product is written. Patching existing versions would be incorrect: a no-op change produces no
    version, but starts one as soon as a late-arriving change precedes it.
    """
    if not dimension.snapshot().exists:
        dimension.create(product_versions(staging.read()).schema)
    partition_column = staging.partition_by

    def rebuild_affected_products(batch_df: DataFrame, marker: CommitMarker) -> None:
        with staged(batch_df.distinct()) as affected_df:
            changes_df = staging.read()
            if partition_column:
                partition_ids = [
                    value
                    for (value,) in affected_df.select(partition_column)
                    .distinct()
                    .collect()
                ]
                changes_df = changes_df.filter(
                    col(partition_column).isin(partition_ids)
                )
            product_ids_df = affected_df.select("product_id")
            with staged(
                lookup_join(changes_df, product_ids_df, ["product_id"], "left_semi")
            ) as history_df:
                dimension.snapshot().replace(
                    product_ids_df, product_versions(history_df), marker
                )

    with following(staging, dimension, max_files_per_batch) as stream_df:
        changed_keys_df = stream_df.select(
            "product_id", *filter(None, [partition_column])
        )
        current = run_batches(changed_keys_df, dimension, rebuild_affected_products)

    source = staging.snapshot()
    marker = current.missed_restatement(source)
    return (
        current.restate(product_versions(source.read()), marker) if marker else current
    )
