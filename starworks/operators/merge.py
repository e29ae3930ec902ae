"""Upserts of a batch into stored rows: update matches, insert new keys, and retain the rest.

Both sides have one row per non-null key. ``order_by`` determines which of two rows is newer, so a
late or replayed batch never overwrites newer values; without it, the batch always takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    when,
)

from starworks.operators.joins import prune_to_batch_ranges
from starworks.operators.sieve import split_candidate_matches
from starworks.sources.merged import MergedSnapshot
from starworks.sources.scratch import staged
from starworks.sources.tables import COMPACT_PARQUET_OPTIONS, CommitMarker


def validate_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise if a key is null or duplicated, since the merge result would be undefined."""
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    invalid_key = (
        batch.groupBy(*keys).count().filter(has_null_key | (col("count") > 1)).first()
    )
    if invalid_key:
        raise ValueError(f"Cannot merge a null or repeated key: {invalid_key.asDict()}")


def _fields(names: Sequence[str], of: str | None = None) -> Column:
    """Pack columns, or fields of the struct ``of``, into a struct that compares with nulls first.

    The constant field makes structs built from an empty list of names compare as equal.
    """
    return struct(lit(0), *(f"{of}.{name}" if of else name for name in names))


def merge_rows(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    insert_only_columns: Sequence[str] = (),
    insert: bool = True,
) -> DataFrame:
    """Return all rows after the merge, each with the ``action`` taken on it.

    The action is 'insert', 'absent' (not in the batch), 'stale' (the stored row is newer), 'same'
    or 'update'. ``insert_only_columns`` are never updated; change detection ignores them and the
    ordering columns. If ``insert`` is false, keys that are not already stored are dropped.
    """
    value_columns = [name for name in batch.columns if name not in keys]
    compared_columns = [
        name for name in value_columns if name not in (*order_by, *insert_only_columns)
    ]
    old, new = col("_old"), col("_new")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "absent")
        .when(_fields(order_by, of="_old") > _fields(order_by, of="_new"), "stale")
        .when(
            _fields(compared_columns, of="_old")
            == _fields(compared_columns, of="_new"),
            "same",
        )
        .otherwise("update")
    )
    joined = stored.select(*keys, struct(*value_columns).alias("_old")).join(
        batch.select(*keys, struct(*value_columns).alias("_new")),
        list(keys),
        "full" if insert else "left",
    )
    latest = when(col("action").isin("absent", "stale"), old).otherwise(new)
    values = [
        (coalesce(old, new) if name in insert_only_columns else latest)[name].alias(
            name
        )
        for name in value_columns
    ]
    return joined.withColumn("action", action).select(*keys, *values, "action")


def find_stored_matches(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    derived: Sequence[str] | None = None,
) -> DataFrame:
    """Return the stored rows whose key is in the batch, with an ``is_replaced`` flag.

    If only certain columns can differ between rows that tie on ``order_by``, pass them as
    ``derived``: a duplicate of the stored row then does not replace it. The batch should be staged.
    If it is small enough to broadcast, the stored rows are only scanned, never shuffled.
    """
    return _join_matches(
        prune_to_batch_ranges(stored, batch, keys[0]), batch, keys, order_by, derived
    )


def _prune_to_candidates(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prune both sides to the rows that may have a match, so that only those are shuffled."""
    pruned = prune_to_batch_ranges(stored, batch, keys[0])
    if stored.schema[keys[0]].dataType == batch.schema[keys[0]].dataType:
        low, high = pruned.agg(F.min(keys[0]), F.max(keys[0])).first()
        batch = batch.filter(col(keys[0]).between(low, high))
    return split_candidate_matches(pruned, batch, keys)[0], batch


def _join_matches(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    derived: Sequence[str] | None,
) -> DataFrame:
    order = _fields(order_by)
    derived_values = _fields(derived or ())
    incoming = batch.select(
        *keys, order.alias("_offered"), derived_values.alias("_values")
    )
    replace_on_tie = lit(True) if derived is None else derived_values != col("_values")
    is_replaced = (order < col("_offered")) | (
        (order == col("_offered")) & replace_on_tie
    )
    joined = stored.join(incoming, list(keys))
    return joined.withColumn("is_replaced", is_replaced).drop("_offered", "_values")


def filter_newer_rows(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return batch rows that are new or newer than the stored row, with that row as ``previous``."""
    previous = stored.select(*keys, struct(*batch.columns).alias("previous"))
    is_newer = _fields(order_by) > _fields(order_by, of="previous")
    joined = batch.join(previous, list(keys), "left")
    return joined.filter(isnull("previous") | is_newer).select(
        *batch.columns, "previous"
    )


def upsert(
    target: MergedSnapshot,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    mark: CommitMarker | None = None,
    known_unique: bool = False,
    derived: Sequence[str] | None = None,
    **counters: int,
) -> MergedSnapshot:
    """Create the target table from the batch, or merge the batch into it, as one new version.

    Only the key and ordering columns of the stored rows are read, and no stored row is rewritten.
    Pass ``known_unique`` to skip key validation if the batch was just deduplicated.
    """
    if target.has_applied(mark):
        return target
    if not known_unique:
        validate_unique_keys(batch, keys)
    if not target.folders:
        return target.append(_cluster_by_key(target, batch, keys), mark, **counters)
    with staged(batch, **COMPACT_PARQUET_OPTIONS) as staged_batch:
        if staged_batch.isEmpty():
            return _record_noop_merge(target, mark, counters)
        unused_columns = set(target.schema.names) - {*keys, target.table.partition_by}
        matches = _join_matches(
            *_prune_to_candidates(target.read(), staged_batch, keys),
            keys,
            order_by,
            derived,
        )
        with staged(matches.drop(*unused_columns)) as staged_matches:
            return write_merged(
                target, staged_batch, staged_matches, keys, mark, **counters
            )


def write_merged(
    target: MergedSnapshot,
    batch: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    mark: CommitMarker | None = None,
    **counters: int,
) -> MergedSnapshot:
    """Write the batch rows that are new or replace a match from :func:`find_stored_matches`."""
    replaced_keys = matches.filter("is_replaced").select(
        *get_storage_key_columns(target, keys)
    )
    skipped_keys = matches.filter("NOT is_replaced").select(*keys)
    if not skipped_keys.isEmpty():
        candidates, unmatched = split_candidate_matches(batch, skipped_keys, keys)
        batch = unmatched.unionByName(
            candidates.join(skipped_keys, list(keys), "left_anti")
        )
    return target.replace(
        replaced_keys, _cluster_by_key(target, batch, keys), mark, **counters
    )


def _record_noop_merge(
    target: MergedSnapshot, mark: CommitMarker | None, counters: dict
) -> MergedSnapshot:
    has_new_metadata = mark or not counters.items() <= target.counters.items()
    return target.note(mark, **counters) if has_new_metadata else target


def get_storage_key_columns(target: MergedSnapshot, keys: Sequence[str]) -> list[str]:
    """Return the columns that locate a stored row: the partition column, if any, and the keys."""
    return [*filter(None, [target.table.partition_by]), *keys]


def _cluster_by_key(
    target: MergedSnapshot, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sort each file by the first key, so that later merges can skip non-matching Parquet pages."""
    return df.sortWithinPartitions(*get_storage_key_columns(target, keys[:1]))
