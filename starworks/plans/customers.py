"""Jobs that maintain the customer dimension."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, struct, when

from starworks.functions.dates import day_of, timestamp_ntz_literal
from starworks.operators.history import versions_from_feed, record_status
from starworks.operators.joins import union_by_name
from starworks.operators.keys import get_max_key, merge_dimension, write_scd2_versions
from starworks.operators.merge import merge_rows
from starworks.operators.sieve import split_candidate_matches
from starworks.plans.star import (
    CHANGE_ORDER,
    CUSTOMER_KEY,
    CUSTOMER_ATTRIBUTES,
    get_current_customers,
    filter_with_customer_id,
)
from starworks.sources.merged import MergedSnapshot, MergedTable
from starworks.sources.scratch import staged
from starworks.sources.tables import CommitMarker, Snapshot, Table

_IDENTITY_COLUMNS = ["first_name", "last_name", "email"]


def _get_current_members(customers: DataFrame) -> DataFrame:
    return get_current_customers(
        customers.select("customer_id", *CUSTOMER_ATTRIBUTES, *CHANGE_ORDER)
    )


def _get_max_customer_key(target: Snapshot) -> int:
    if "last_key" in target.counters:
        return target.counters["last_key"]
    return get_max_key(target.read(), CUSTOMER_KEY) if target.exists else 0


def _merge_members(
    target: MergedSnapshot,
    members: DataFrame,
    run_time: datetime,
    mark: CommitMarker | None = None,
    keep: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
) -> Snapshot:
    """Upsert ``members`` with a single scan of the dimension, without rewriting other rows."""
    if target.has_applied(mark):
        return target
    last_key = _get_max_customer_key(target)
    insert_metrics = Observation()

    def merge_batch(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = merge_dimension(
            existing,
            batch,
            ["customer_id"],
            CUSTOMER_KEY,
            run_time,
            CHANGE_ORDER,
            keep,
            last_key,
        )
        rows = rows.observe(
            insert_metrics, count_if(col("action") == "insert").alias("last_key")
        )
        return rows.drop("action").withColumns(dict(derived or {}))

    if not target.exists:
        return target.append(
            merge_batch(None, members), mark, insert_metrics, last_key=last_key
        )
    with staged(members) as batch:
        candidates, _ = split_candidate_matches(target.read(), batch, ["customer_id"])
        with staged(candidates.join(batch, "customer_id", "left_semi")) as existing:
            stale_keys = existing.select("customer_id")
            rows = merge_batch(existing, batch)
            return target.replace(
                stale_keys, rows, mark, insert_metrics, last_key=last_key
            )


def load_dim_customers(
    customers: DataFrame,
    dimension: MergedTable,
    run_time: datetime,
    mark: CommitMarker | None = None,
) -> Snapshot:
    """Upsert silver customers into the SCD Type 1 dimension, creating it if needed.

    ``customers`` may be the full feed or an incremental batch. The dimension stores the sequence
    columns of each member's latest change, so an older change never overwrites a newer one.
    """
    return _merge_members(
        dimension.snapshot(), _get_current_members(customers), run_time, mark
    )


def restate_dim_customers(
    customers: DataFrame,
    dimension: MergedTable,
    run_time: datetime,
    mark: CommitMarker | None = None,
) -> Snapshot:
    """Restate the dimension from a rebuilt silver table, preserving existing surrogate keys.

    Only new or changed members are written, with ``update_date`` set to ``run_time``.
    """
    target = dimension.snapshot()
    members = _get_current_members(customers)
    if target.has_applied(mark):
        return target
    values = struct(*CUSTOMER_ATTRIBUTES, *CHANGE_ORDER)
    existing = target.read().select(
        "customer_id", CUSTOMER_KEY, "create_date", values.alias("_old")
    )
    changed = members.join(existing, "customer_id", "left").filter(
        ~values.eqNullSafe(col("_old"))
    )
    with staged(changed.withColumn("_is_new", isnull("_old")).drop("_old")) as rows:
        updates = rows.filter("NOT _is_new").withColumn(
            "update_date", timestamp_ntz_literal(run_time)
        )
        new_members = rows.filter("_is_new").select(*members.columns)
        last_key = _get_max_customer_key(target)
        inserts = merge_dimension(
            None,
            new_members,
            ["customer_id"],
            CUSTOMER_KEY,
            run_time,
            last_key=last_key,
        )
        restated = updates.drop("_is_new").unionByName(inserts.drop("action"))
        stale_keys, restated = updates.select("customer_id"), restated.select(
            *target.schema.names
        )
        return target.replace(
            stale_keys, restated, mark, last_key=last_key + new_members.count()
        )


def load_with_placeholders(
    customers: DataFrame, orders: DataFrame, dimension: MergedTable, run_time: datetime
) -> Snapshot:
    """Load an SCD Type 1 dimension, adding placeholders for customers seen only in orders.

    ``status`` is 'inferred' for a placeholder, 'resolved' once its customer record arrives, and
    'regular' otherwise. A placeholder has no ``record_id``, so any real change supersedes it.
    """
    order_customer_ids = orders.select("customer_id").distinct()
    is_placeholder = col("record_id").isNull()
    members = _get_current_members(
        union_by_name([customers, order_customer_ids])
    ).withColumn("was_inferred", is_placeholder)
    status = when(is_placeholder, "inferred").when(col("was_inferred"), "resolved")
    derived = {"status": status.otherwise("regular")}
    return _merge_members(
        dimension.snapshot(), members, run_time, keep=["was_inferred"], derived=derived
    )


def merge_customer_changes(changes: DataFrame, dimension: Table) -> Snapshot:
    """Merge newly landed bronze customer rows, and store the ``action`` taken on each customer."""
    columns = ["customer_id", *_IDENTITY_COLUMNS, "city", "state", *CHANGE_ORDER]
    batch = get_current_customers(changes.select(*columns))
    target = dimension.snapshot()
    existing = target.read() if target.exists else batch.limit(0)
    return target.overwrite(merge_rows(existing, batch, ["customer_id"], CHANGE_ORDER))


def load_customer_history(
    customers: DataFrame, dimension: MergedTable, mark: CommitMarker | None = None
) -> Snapshot:
    """Write the SCD Type 2 history of names and emails, using each day's last bronze change.

    ``customers`` must contain the full change history of every customer in it. Existing versions
    keep their surrogate keys, and other customers are left unchanged.
    """
    changes = filter_with_customer_id(customers).filter(col("changed_at").isNotNull())
    changes = changes.withColumn("day", day_of("changed_at"))
    history = versions_from_feed(
        changes, "customer_id", "day", CHANGE_ORDER, _IDENTITY_COLUMNS
    ).select(
        "customer_id",
        *_IDENTITY_COLUMNS,
        col("start_at").alias("effective_date"),
        col("end_at").alias("end_date"),
        record_status().alias("record_status"),
    )
    target = dimension.snapshot()
    return write_scd2_versions(
        target, history, "customer_id", "effective_date", CUSTOMER_KEY, mark
    )


def migrate_legacy_keys(
    legacy_dim: DataFrame, customers: DataFrame, run_time: datetime
) -> DataFrame:
    """Migrate surrogate keys from a legacy dimension that may have duplicate or invalid rows.

    A customer with several keys keeps the smallest. New keys start above the maximum legacy key,
    including keys on invalid rows. ``status`` is 'new', 'existing' or 'absent'.
    """
    valid_rows = filter_with_customer_id(legacy_dim).filter(
        col(CUSTOMER_KEY).isNotNull()
    )
    min_key_row = F.min(struct(CUSTOMER_KEY, "create_date", "update_date")).alias(
        "first"
    )
    existing = (
        valid_rows.groupBy("customer_id")
        .agg(min_key_row)
        .select("customer_id", "first.*")
    )
    incoming = filter_with_customer_id(customers).select("customer_id").distinct()
    last_key = get_max_key(legacy_dim, CUSTOMER_KEY)
    merged = merge_dimension(
        existing, incoming, ["customer_id"], CUSTOMER_KEY, run_time, last_key=last_key
    )
    action = col("action")
    status = when(action == "insert", "new").when(action == "absent", "absent")
    return merged.select(
        "customer_id",
        CUSTOMER_KEY,
        status.otherwise("existing").alias("status"),
        "create_date",
        "update_date",
    )
