"""Jobs that maintain the order fact table.

The merge key is the table's grain: order and product. Dimension keys are not part of it, so a
correction or a late-arriving dimension row updates the line and never creates a duplicate.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from starworks.functions.amounts import MONEY_TYPE, extended_amount
from starworks.functions.dates import day_of, ceil_to_day, parse_day
from starworks.operators.history import get_current_versions
from starworks.operators.joins import as_of_join, balanced_lookup_join, with_membership
from starworks.operators.merge import (
    filter_newer_rows,
    get_storage_key_columns,
    find_stored_matches,
    upsert,
    write_merged,
)
from starworks.operators.sieve import split_candidate_matches
from starworks.plans.star import (
    CUSTOMER_KEY,
    DELIVERY_ORDER,
    LINE_KEY,
    LINE_VALUE_COLUMNS,
    PRODUCT_KEY,
    deduplicate_order_lines,
)
from starworks.sources.merged import MergedSnapshot, MergedTable
from starworks.sources.scratch import staged
from starworks.sources.tables import CommitMarker, Snapshot, Table

UNKNOWN_MEMBER = -1
FOREIGN_KEYS = [CUSTOMER_KEY, PRODUCT_KEY]

_LINE_COLUMNS = [*LINE_KEY, *DELIVERY_ORDER, *LINE_VALUE_COLUMNS, "year"]


def upsert_lines(
    target: MergedSnapshot,
    lines: DataFrame,
    mark: CommitMarker | None = None,
    derived: Sequence[str] | None = None,
    **counters: int,
) -> MergedSnapshot:
    """Upsert deduplicated order lines into ``target``, keeping the latest record for each line."""
    options = {"known_unique": True, "derived": derived}
    return upsert(target, lines, LINE_KEY, DELIVERY_ORDER, mark, **options, **counters)


def has_unknown_member(unknown_key: int | None) -> Column:
    """Return whether a fact row references an unknown customer or product."""
    return col(CUSTOMER_KEY).eqNullSafe(unknown_key) | col(PRODUCT_KEY).eqNullSafe(
        unknown_key
    )


def _with_customer_key(
    lines: DataFrame,
    source: DataFrame,
    dim_customers: DataFrame,
    unknown_key: int | None,
) -> DataFrame:
    """Add the customer key to lines from ``source``, keeping partitions small enough to sort."""
    key_lookup = dim_customers.select("customer_id", CUSTOMER_KEY)
    joined = balanced_lookup_join(lines, key_lookup, "customer_id", source, LINE_KEY)
    return joined.withColumn(CUSTOMER_KEY, coalesce(CUSTOMER_KEY, lit(unknown_key)))


def _with_product_key(
    lines: DataFrame,
    source: DataFrame,
    dim_products: DataFrame,
    unknown_key: int | None,
) -> DataFrame:
    """Add the product key to lines from ``source``.

    The key is ``product_id`` if the product has a current version, and ``unknown_key`` otherwise.
    """
    flagged = with_membership(
        lines, get_current_versions(dim_products), "product_id", "_is_known", source
    )
    key = when(col("_is_known"), col("product_id"))
    key = key.cast(dim_products.schema["product_id"].dataType)
    return flagged.withColumn(PRODUCT_KEY, coalesce(key, lit(unknown_key))).drop(
        "_is_known"
    )


def build_fact_rows(
    orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    unknown_key: int | None = None,
) -> DataFrame:
    """Deduplicate silver order lines, then add both dimension keys and the extended amount."""
    lines = deduplicate_order_lines(orders.select(*_LINE_COLUMNS))
    keyed_lines = _with_customer_key(lines, orders, dim_customers, unknown_key)
    keyed_lines = _with_product_key(keyed_lines, orders, dim_products, unknown_key)
    return keyed_lines.withColumn("extended_amount", extended_amount().cast(MONEY_TYPE))


def get_unresolved_lines_table(fact: Table) -> Table:
    """Return the side table that holds a copy of the fact rows with unresolved dimension keys."""
    return Table(fact.spark, f"{fact.path}/_unresolved", packed=True)


def _has_unresolved_customer(unknown_key: int | None) -> Column:
    # Exclude lines with a null customer_id: they can never be resolved, and there may be many.
    return col(CUSTOMER_KEY).eqNullSafe(unknown_key) & isnotnull("customer_id")


def _has_unresolved_key(unknown_key: int | None) -> Column:
    return _has_unresolved_customer(unknown_key) | col(PRODUCT_KEY).eqNullSafe(
        unknown_key
    )


def _read_unresolved_lines(fact: Snapshot, unknown_key: int | None) -> DataFrame:
    """Read the unresolved lines table, or scan the fact table if another write made it stale."""
    unresolved_snapshot = get_unresolved_lines_table(fact.table).snapshot()
    if unresolved_snapshot.counters.get("fact") == fact.version:
        return unresolved_snapshot.read()
    return fact.read().filter(_has_unresolved_key(unknown_key))


def _update_unresolved_lines(
    before: Snapshot, after: Snapshot, unknown_key: int | None
) -> Snapshot:
    """Refresh the unresolved lines table from the rows added by one write, and return ``after``."""
    unresolved_snapshot = get_unresolved_lines_table(after.table).snapshot()
    if unresolved_snapshot.counters.get("fact") != after.version:
        appended = after.read_appended(before.version)
        unresolved = appended.filter(_has_unresolved_key(unknown_key))
        if before.exists:
            previous = _read_unresolved_lines(before, unknown_key)
            unchanged = previous.join(
                split_candidate_matches(appended, previous, LINE_KEY)[0],
                LINE_KEY,
                "left_anti",
            )
            unresolved = unresolved.unionByName(unchanged)
        unresolved_snapshot.overwrite(unresolved, fact=after.version)
    return after


def _resolve_unknown_keys(
    fact: Snapshot,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    unknown_key: int | None,
) -> DataFrame:
    """Retry dimension lookups for unresolved lines, and return those whose keys changed."""
    keys = struct(*FOREIGN_KEYS)
    unresolved = _read_unresolved_lines(fact, unknown_key).withColumn(
        "_stored_keys", keys
    )
    retried = _with_product_key(unresolved, unresolved, dim_products, unknown_key)
    # Skip the customer join's shuffle for lines whose only missing key is a still-unknown product.
    product_key_changed = ~col(PRODUCT_KEY).eqNullSafe(col("_stored_keys")[PRODUCT_KEY])
    retried = retried.filter(
        product_key_changed | _has_unresolved_customer(unknown_key)
    )
    retried = _with_customer_key(
        retried.drop(CUSTOMER_KEY), unresolved, dim_customers, unknown_key
    )
    return retried.filter(keys != col("_stored_keys")).select(*fact.schema.names)


def load_fact(
    orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    fact: MergedTable,
    unknown_key: int | None = None,
    mark: CommitMarker | None = None,
) -> Snapshot:
    """Upsert silver orders into the fact table, creating it if needed.

    ``orders`` may be the full feed or an incremental batch. Dimension lookups for existing lines
    with ``unknown_key`` are retried in the same write.
    """
    target = fact.snapshot()
    rows = orders.select(*_LINE_COLUMNS)
    with ExitStack() as stack:
        if target.exists:
            resolved = _resolve_unknown_keys(
                target, dim_customers, dim_products, unknown_key
            )
            rows = rows.unionByName(
                stack.enter_context(staged(resolved.select(*_LINE_COLUMNS)))
            )
        lines = build_fact_rows(rows, dim_customers, dim_products, unknown_key)
        loaded = upsert_lines(target, lines, mark, FOREIGN_KEYS)
    return _update_unresolved_lines(target, loaded, unknown_key)


def repair_fact(
    dim_customers: DataFrame,
    dim_products: DataFrame,
    fact: MergedTable,
    unknown_key: int | None = None,
) -> Snapshot:
    """Retry lookups for lines with ``unknown_key``, without reading orders or other fact rows."""
    repaired = target = fact.snapshot()
    with staged(
        _resolve_unknown_keys(target, dim_customers, dim_products, unknown_key)
    ) as lines:
        if not lines.isEmpty():
            repaired = target.replace(
                lines.select(*get_storage_key_columns(target, LINE_KEY)), lines
            )
    return _update_unresolved_lines(target, repaired, unknown_key)


def backfill_year(latest_lines: DataFrame, fact: MergedTable, year: int) -> Snapshot:
    """Backfill every line whose existing or latest record falls in ``year``.

    ``latest_lines`` must have the fact table's columns. A line whose year changes moves between
    partitions in a single write. Unchanged lines are not rewritten.
    """
    target = fact.snapshot()
    existing = target.read().filter(col("year") == year)
    existing = existing.select(*LINE_KEY, lit(True).alias("_was_in_year"))
    affected = latest_lines.join(existing, LINE_KEY, "left").filter(
        (col("year") == year) | col("_was_in_year")
    )
    columns = target.schema.names
    return upsert_lines(target, affected.select(*columns), derived=columns)


def compact_fact(fact: MergedTable) -> Snapshot:
    """Compact the fact table. No rows change, so a current unresolved lines table stays valid."""
    before = fact.snapshot()
    unresolved_snapshot = get_unresolved_lines_table(fact).snapshot()
    after = before.compact()
    if unresolved_snapshot.counters.get("fact") == before.version:
        unresolved_snapshot.note(CommitMarker("fact", after.version))
    return after


def extract_bronze_lines(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze order lines and add ``year``, keeping the raw ``order_date`` string."""
    rows = bronze.withColumn("year", F.year(parse_day("order_date")))
    return deduplicate_order_lines(rows.select(*_LINE_COLUMNS))


def merge_and_log_changes(
    lines: DataFrame, fact: MergedTable, change_log: Table, delivery: int
) -> Snapshot:
    """Merge batch number ``delivery``, and append its inserts and updates to ``change_log``.

    Lines resent without changes are not logged. The log is written first: after a failure between
    the two writes, retrying the batch updates the fact table without duplicating log entries.
    """
    mark = CommitMarker("delivery", delivery)
    target = fact.create(lines.schema)
    if target.has_applied(mark):
        return target
    with (
        staged(lines) as batch,
        staged(
            find_stored_matches(target.read(), batch, LINE_KEY, DELIVERY_ORDER)
        ) as matches,
    ):
        log_entries = _build_change_log(
            filter_newer_rows(matches, batch, LINE_KEY, DELIVERY_ORDER)
        )
        change_log.append(log_entries.withColumn("delivery", lit(delivery)), mark)
        return write_merged(target, batch, matches, LINE_KEY, mark)


def _build_change_log(changes: DataFrame) -> DataFrame:
    previous = col("previous")
    has_changed = struct(*LINE_VALUE_COLUMNS) != struct(
        *(f"previous.{name}" for name in LINE_VALUE_COLUMNS)
    )
    return changes.filter(previous.isNull() | has_changed).select(
        *LINE_KEY,
        when(previous.isNull(), "insert").otherwise("update").alias("action"),
        "record_id",
        previous["total_amount"].alias("old_amount"),
        col("total_amount").alias("new_amount"),
    )


def with_product_version_as_of_order(
    lines: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Join each line to the product version in effect at the start of its order date."""
    periods = dim_products.withColumns(
        {"from_day": ceil_to_day("start_at"), "until_day": ceil_to_day("end_at")}
    )
    return as_of_join(
        lines.withColumn("day", day_of("order_date")), periods, "product_id", "day"
    )


def with_history_keys(
    lines: DataFrame, customer_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Add the SCD Type 2 customer and product surrogate keys as of each line's order date.

    A key is null if the date is unparseable or the member had no version on that date.
    """
    products = product_history.select("product_id", "start_at", "end_at", PRODUCT_KEY)
    customers = customer_history.select(
        "customer_id",
        col("effective_date").alias("from_day"),
        col("end_date").alias("until_day"),
        CUSTOMER_KEY,
    )
    keyed_lines = as_of_join(
        with_product_version_as_of_order(lines, products),
        customers,
        "customer_id",
        "day",
    )
    return keyed_lines.select(
        *LINE_KEY,
        *FOREIGN_KEYS,
        col("day").alias("order_date"),
        "quantity",
        "unit_price",
        extended_amount().cast(MONEY_TYPE).alias("extended_amount"),
        *DELIVERY_ORDER,
        "customer_id",
        "year",
    )
