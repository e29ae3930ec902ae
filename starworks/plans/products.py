"""Batch jobs for product history. The continuously maintained dimension is a streaming job."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starworks.operators.dedupe import get_latest_records
from starworks.operators.history import record_status, versions_from_snapshots
from starworks.operators.keys import write_scd2_versions
from starworks.plans.star import (
    DELIVERY_ORDER,
    PRODUCT_KEY,
    PRODUCT_RULES,
    PRODUCT_ATTRIBUTES,
    product_versions,
)
from starworks.sources.merged import MergedTable
from starworks.sources.tables import CommitMarker, Snapshot, Table


def load_keyed_versions(
    products: DataFrame, dimension: MergedTable, mark: CommitMarker | None = None
) -> Snapshot:
    """Write the SCD Type 2 history of silver products, with a surrogate key for each version.

    ``products`` must contain the full change history of every product in it. Existing versions
    keep their surrogate keys, and other products are left unchanged.
    """
    history = product_versions(products).select(
        "product_id",
        "start_at",
        "end_at",
        *PRODUCT_ATTRIBUTES,
        record_status().alias("record_status")
    )
    target = dimension.snapshot()
    return write_scd2_versions(
        target, history, "product_id", "start_at", PRODUCT_KEY, mark
    )


def load_dump_history(dumps: DataFrame, history: Table) -> Snapshot:
    """Rebuild the SCD Type 2 product history from full catalogue dumps."""
    valid_rows = dumps.filter(" AND ".join(PRODUCT_RULES.values()))
    deduplicated = get_latest_records(
        valid_rows, ["product_id", "dump_date"], DELIVERY_ORDER
    )
    return history.overwrite(
        versions_from_snapshots(
            deduplicated, dumps, ["product_id"], "dump_date", PRODUCT_ATTRIBUTES
        )
    )


def publish_catalogue_dump(
    dumps: DataFrame, dump_date: date | None, catalogue: Table
) -> Snapshot:
    """Overwrite the catalogue table with the dump for ``dump_date``, deduplicated by product."""
    dump = dumps.filter(
        (col("dump_date") == lit(dump_date)) & col("product_id").isNotNull()
    )
    products = get_latest_records(dump, ["product_id"], DELIVERY_ORDER)
    return catalogue.overwrite(products.select("product_id", *PRODUCT_ATTRIBUTES))
