"""Type 2 history: turning a feed of changes into versions with a start and an end.

One key may hold a large share of all changes, even on one day, so no window runs over the whole of
a long history. Changes are first compared within their second. At most two rows of each second take
part in the pass over a day, and at most two of each day in the pass across days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DateType

from starworks.functions.dates import day_of, micros_of
from starworks.operators.dedupe import latest
from starworks.operators.joins import lookup
from starworks.operators.sieve import sift

_SHORT_HISTORY = 1000


def versions(
    changes: DataFrame, keys: Sequence[str], time: str, tracked: Sequence[str]
) -> DataFrame:
    """Keep the changes that start a version: a key's first, and each that alters ``tracked``.

    ``changes`` has one row per key and non-null ``time``. In the result, ``time`` is named
    ``start_at``; ``end_at`` is the next version's start, null for the current one; ``previous``
    holds the tracked values of the version before. Null equals null, and NaN equals NaN.
    """
    rows = _unlinked(changes, time)
    is_daily = changes.schema[time].dataType == DateType()
    # Rows that found both neighbours go on alone, where further passes alter nothing.
    is_settled = isnotnull("previous") & isnotnull("end_at")
    for period in *([] if is_daily else _periods("start_at")), lit(0):
        block = struct(period, when(is_settled, col("start_at")))
        rows = _link_neighbours(rows, keys, block, struct(*tracked))
    return rows


def feed_versions(
    feed: DataFrame,
    key: str,
    time: str,
    order_by: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Return the :func:`versions` of a feed; of rows that clash, the last in ``order_by`` wins.

    Keys with a short history are settled in one shuffle. Only the others take several passes.
    """
    busy = feed.groupBy(key).count().filter(col("count") > _SHORT_HISTORY)
    long, short = sift(feed, busy, [key])
    changes = _unlinked(latest(short.repartition(key), [key, time], order_by), time)
    settled = _link_neighbours(changes, [key], lit(0), struct(*tracked))
    return settled.unionByName(
        versions(latest(long, [key, time], order_by), [key], time, tracked)
    )


def _unlinked(changes: DataFrame, time: str) -> DataFrame:
    rows = changes.withColumnRenamed(time, "start_at")
    return rows.withColumns({"previous": lit(None), "end_at": lit(None)})


def _periods(time: str) -> list[Column]:
    """Return the second and the day that a time lies in."""
    micros = micros_of(col(time).cast("timestamp_ntz"))
    return [micros - pmod(micros, lit(1_000_000)), day_of(time)]


def _link_neighbours(
    rows: DataFrame, keys: Sequence[str], block: Column, values: Column
) -> DataFrame:
    """Fill in ``previous`` and ``end_at`` within each block, and drop rows that change nothing."""
    in_order = Window.partitionBy(*keys, "_block").orderBy("start_at")
    is_change = ~values.eqNullSafe(col("previous"))
    # A row that turns out to be a repeat starts nothing, but may know when the next change comes.
    next_change = when(is_change, col("start_at")).otherwise(col("end_at"))
    return (
        rows.withColumn("_block", block)
        .withColumn("previous", coalesce("previous", lag(values).over(in_order)))
        .filter(next_change.isNotNull())
        .withColumn("end_at", coalesce("end_at", lead(next_change).over(in_order)))
        .filter(is_change)
        .drop("_block")
    )


def record_status(end: str = "end_at") -> Column:
    """Label a version 'ACTIVE' while it has no end, else 'EXPIRED'."""
    return when(col(end).isNull(), "ACTIVE").otherwise("EXPIRED")


def current(history: DataFrame) -> DataFrame:
    """Keep the version of each key that is in force now."""
    return history.filter(col("end_at").isNull())


def versions_from_dumps(
    listed: DataFrame,
    dump_days: DataFrame,
    keys: Sequence[str],
    day: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Derive versions from full dumps, where a key that is not listed has been removed.

    ``listed`` has one row per key and dump, and ``dump_days`` names every dump in its column
    ``day``. A version is a longest run of consecutive dumps with equal ``tracked`` values. It gets
    an ``effective_date``, the dump after it as ``end_date``, and an ``end_reason``.
    """
    # There is at most one dump a day, so the calendar bounds this list and every window below.
    days = dump_days.agg(sort_array(collect_set(day)).alias("days"))
    calendar = days.select(posexplode("days").alias("number", day), "days")
    calendar = calendar.select(day, get("days", col("number") + 1).alias("end_date"))

    by_day = Window.partitionBy(*keys).orderBy(day)
    before = lag(struct("end_date", *tracked)).over(by_day)
    starts = ~struct(col(day).alias("end_date"), *tracked).eqNullSafe(before)
    reason = when(lead(day).over(by_day) == col("end_date"), "changed")
    reason = reason.when(col("end_date").isNotNull(), "removed")
    return (
        listed.join(broadcast(calendar), day)
        .withColumns({"effective_date": when(starts, col(day)), "end_reason": reason})
        .withColumn("effective_date", F.max("effective_date").over(by_day))
        .withColumn("_next", lead("effective_date").over(by_day))
        .filter(~col("effective_date").eqNullSafe(col("_next")))
        .select(*keys, *tracked, "effective_date", "end_date", "end_reason")
    )


def with_earlier_max(
    rows: DataFrame, key: str, time: str, value: str, name: str
) -> DataFrame:
    """Add ``name``, the greatest ``value`` of the key's rows with a strictly earlier ``time``."""

    def with_earlier(maxima: DataFrame, *levels: str) -> DataFrame:
        """Look back within the enclosing period, then over the maxima of the periods before it."""
        *enclosing, own = levels
        before = Window.partitionBy(key, *enclosing).orderBy(own)
        within = F.max(value).over(before.rowsBetween(Window.unboundedPreceding, -1))
        if not enclosing:
            return maxima.withColumn(name, within)
        periods = maxima.groupBy(key, *enclosing).agg(F.max(value).alias(value))
        joined = maxima.join(
            with_earlier(periods, *enclosing).drop(value), [key, *enclosing]
        )
        return joined.withColumn(name, greatest(name, within))

    moments = rows.groupBy(key, time).agg(F.max(value).alias(value))
    moments = moments.withColumns(
        dict(zip(["_second", "_day"], _periods(time), strict=True))
    )
    earlier = with_earlier(moments, "_day", "_second", time)
    return lookup(rows, earlier.select(key, time, name), [key, time])


def differences(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Compare two versions of a table with one row per key, and return the keys that differ.

    ``change`` is 'insert', 'delete' or 'update'; ``changed_columns`` names what an update altered;
    ``old`` and ``new`` hold each side's compared values, or null where the key is absent.
    """
    pairs = old.select(*keys, struct(*compared).alias("old")).join(
        new.select(*keys, struct(*compared).alias("new")), list(keys), "full"
    )
    before, after = col("old"), col("new")
    change = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    altered = [when(~before[name].eqNullSafe(after[name]), name) for name in compared]
    changed_columns = when(change == "update", concat_ws(",", *altered))
    return pairs.filter(~before.eqNullSafe(after)).withColumns(
        {"change": change, "changed_columns": changed_columns}
    )
