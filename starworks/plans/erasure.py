"""Erase customer PII while preserving keys and orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from starworks.operators.joins import lookup_join
from starworks.operators.sieve import split_candidate_matches
from starworks.schemas import RESCUED_DATA_COLUMN
from starworks.sources.scratch import staged
from starworks.sources.tables import CommitMarker, Snapshot, Table

# PII columns in the customer feed, plus the columns derived from them.
PERSONAL_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "city",
    RESCUED_DATA_COLUMN,
    "full_name",
    "domains",
)


def register_erasure_requests(requests: DataFrame, erased: Table) -> Snapshot:
    """Append each requested ``customer_id`` to the erasure table, skipping existing IDs."""
    target = erased.snapshot()
    ids = requests.select("customer_id").dropna().distinct()
    if target.exists:
        ids = ids.join(target.read(), "customer_id", "left_anti")
    with staged(ids) as new_ids:
        return target if target.exists and new_ids.isEmpty() else target.append(new_ids)


def blanked(rows: DataFrame, erased: Snapshot) -> DataFrame:
    """Set PII columns to null for the customers in ``erased``. Other rows pass through as is."""
    if not erased.exists:
        return rows
    erasure_flags = erased.read().withColumn("_erased", lit(True))
    pii_columns = (name for name in PERSONAL_COLUMNS if name in rows.columns)
    mask_exprs = {name: when(isnull("_erased"), col(name)) for name in pii_columns}
    candidates, unmatched = split_candidate_matches(
        rows, erasure_flags, ["customer_id"]
    )
    masked = (
        lookup_join(candidates, erasure_flags, ["customer_id"])
        .withColumns(mask_exprs)
        .drop("_erased")
    )
    return unmatched.unionByName(masked)


def erase_customer_data(table: Table, erased: Snapshot) -> Snapshot:
    """Rewrite a table without erased customers' PII, and block reads of its earlier versions."""
    target = table.snapshot()
    mark = CommitMarker("erasure", erased.version)
    if not (target.exists and erased.exists) or target.has_applied(mark):
        return target
    return target.overwrite(
        blanked(target.read(), erased), mark, readable_from=target.version + 1
    )
