"""Surrogate key assignment and slowly changing dimension (SCD) merges."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starworks.functions.dates import timestamp_ntz_literal
from starworks.operators.joins import lookup_join
from starworks.operators.merge import merge_rows
from starworks.operators.ordering import number_rows
from starworks.sources.merged import MergedSnapshot
from starworks.sources.scratch import staged
from starworks.sources.tables import CommitMarker


def get_max_key(df: DataFrame, surrogate_key: str) -> int:
    """Return the largest surrogate key in use, or 0 if there is none."""
    return df.agg(coalesce(F.max(surrogate_key), lit(0))).first()[0]


def assign_new_member_keys(
    source: DataFrame,
    stored: DataFrame | None,
    natural_key: Sequence[str],
    surrogate_key: str,
    last_key: int,
) -> DataFrame:
    """Return the source rows not yet stored, with consecutive surrogate keys in natural key order."""
    new_members = (
        source
        if stored is None
        else source.join(stored, list(natural_key), "left_anti")
    )
    return number_rows(new_members, natural_key, surrogate_key, last_key)


def merge_dimension(
    stored: DataFrame | None,
    source: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    run_time: datetime,
    order_by: Sequence[str] = (),
    insert_only_columns: Sequence[str] = (),
    last_key: int | None = None,
) -> DataFrame:
    """Return an SCD type 1 dimension after merging ``source``, which has one row per member.

    New members get keys after ``last_key``, by default the stored maximum, and ``run_time`` as
    ``create_date``. Existing members keep both, as well as their ``insert_only_columns``. Every
    member of the source gets ``run_time`` as ``update_date``. ``stored`` is None on the initial
    load. See :func:`merge_rows` for the ``action`` column.
    """
    if last_key is None:
        last_key = 0 if stored is None else get_max_key(stored, surrogate_key)
    now = timestamp_ntz_literal(run_time)
    audit_columns = {"update_date": now, "create_date": now}
    new_members = assign_new_member_keys(
        source, stored, natural_key, surrogate_key, last_key
    )
    new_members = new_members.withColumns({**audit_columns, "action": lit("insert")})
    if stored is None:
        return new_members

    batch = source.withColumns(
        {surrogate_key: lit(None).cast("bigint"), **audit_columns}
    )
    preserved_columns = [surrogate_key, *audit_columns, *insert_only_columns]
    existing_members = merge_rows(
        stored, batch, natural_key, order_by, preserved_columns, insert=False
    )
    update_date = when(col("action") == "absent", col("update_date")).otherwise(now)
    return existing_members.withColumn("update_date", update_date).unionByName(
        new_members
    )


def write_scd2_versions(
    target: MergedSnapshot,
    history: DataFrame,
    member_key: str,
    start_column: str,
    surrogate_key: str,
    mark: CommitMarker | None = None,
) -> MergedSnapshot:
    """Replace the stored versions of some SCD type 2 members with their full ``history``.

    A version whose ``member_key`` and ``start_column`` are already stored keeps its surrogate key.
    Late-arriving changes can remove a version, so the key high-water mark is stored with the table
    and no key is ever reused.
    """
    if target.has_applied(mark):
        return target
    version_key = [member_key, start_column]
    columns = [surrogate_key, *history.columns]
    if not target.exists:
        new_versions = assign_new_member_keys(
            history, None, version_key, surrogate_key, 0
        )
        return target.append(
            new_versions.select(*columns),
            mark,
            last_key=get_max_key(new_versions, surrogate_key),
        )

    with staged(history) as versions:
        stored = lookup_join(
            target.read(),
            versions.select(member_key).distinct(),
            [member_key],
            "left_semi",
        )
        with staged(stored.select(*version_key, surrogate_key)) as existing:
            new_versions = assign_new_member_keys(
                versions,
                existing,
                version_key,
                surrogate_key,
                target.counters["last_key"],
            )
            keyed_versions = (
                versions.join(existing, version_key)
                .unionByName(new_versions)
                .select(*columns)
            )
            last_key = max(
                target.counters["last_key"], get_max_key(new_versions, surrogate_key)
            )
            return target.replace(
                existing.select(member_key).distinct(),
                keyed_versions,
                mark,
                last_key=last_key,
            )
