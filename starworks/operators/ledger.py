"""Incremental totals that handle corrections without rewriting the underlying rows.

A ledger is an append-only table. A new row is appended with ``sign`` 1. A correction is appended
together with a reversal of the row it replaces, which has ``sign`` -1. Stored totals are updated by
adding the signed measures of the entries that they do not include yet.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from starworks.operators.dedupe import get_latest_records
from starworks.operators.merge import filter_newer_rows, find_stored_matches
from starworks.sources.scratch import staged
from starworks.sources.tables import CommitMarker, Snapshot


def post_to_ledger(
    ledger: Snapshot,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    mark: CommitMarker | None = None,
) -> Snapshot:
    """Post a batch with one row per key, skipping rows that are not newer than the ledger's."""
    if ledger.has_applied(mark):
        return ledger
    if not ledger.exists:
        return ledger.append(batch.withColumn("sign", lit(1)), mark)
    with staged(batch) as staged_batch:
        current = get_latest_records(
            find_stored_matches(ledger.read(), staged_batch, keys, order_by),
            keys,
            order_by,
        )
        new_entry = struct(*staged_batch.columns, lit(1).alias("sign"))
        reversal = struct("previous.*", lit(-1).alias("sign"))
        entries = when(isnull("previous"), array(new_entry)).otherwise(
            array(new_entry, reversal)
        )
        changes = filter_newer_rows(current, staged_batch, keys, order_by)
        return ledger.append(changes.select(inline(entries)), mark)


def apply_delta_to_totals(
    totals: Snapshot, delta: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Add signed measures to stored totals, dropping groups whose ``count_column`` falls to 0."""
    measures = [field for field in delta.schema if field.name not in keys]
    combined = delta.unionByName(totals.read()) if totals.exists else delta
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]
    return combined.groupBy(*keys).agg(*sums).filter(col(count_column) != 0)
