"""Stream into versioned tables with idempotent micro-batch commits."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from starworks.sources.files import MAX_FILES_PER_BATCH
from starworks.sources.tables import CommitMarker, Snapshot, Table


@contextmanager
def following(
    source: Table, reader: Table, max_files_per_batch: int = MAX_FILES_PER_BATCH
) -> Iterator[DataFrame]:
    """Yield a stream of ``source`` for the consumer ``reader``: an initial snapshot, then appends.

    Later rewrites, such as compactions, are skipped. If a folder was deleted before the consumer
    finished processing it, this raises rather than silently losing data.
    """
    latest = source.snapshot()
    progress_log = Table(reader.spark, f"{reader.path}/_following")
    if not latest.exists:
        raise FileNotFoundError(f"No table has been written at {source.path}.")
    progress = progress_log.snapshot()
    start_version = progress.counters.get("start", latest.version)
    processed_version = progress.counters.get("finished")
    required_folders = latest.appended_folders(processed_version or start_version)
    required_folders += (
        () if processed_version else source.snapshot(start_version).folders
    )
    if missing := [name for name in required_folders if not source.folder.exists(name)]:
        raise FileNotFoundError(
            f"{reader.path} has not read {missing} of {source.path}; reset it."
        )
    stream_df = latest.stream_appends(start_version, max_files_per_batch)
    progress = progress.note(CommitMarker("start", start_version))
    yield stream_df
    progress.note(CommitMarker("finished", latest.version))


def run_batches(
    stream_df: DataFrame,
    target: Table,
    process_batch: Callable[[DataFrame, CommitMarker], object],
    output_mode: str = "append",
) -> Snapshot:
    """Call ``process_batch`` on each available micro-batch and return the target's final snapshot.

    The checkpoint is stored in the target's folder, so both are moved and reset together.
    ``process_batch`` must write the target last, using the given commit marker: Spark replays
    uncommitted batches, and a replayed batch is skipped if its marker is already stored.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        marker = CommitMarker(f"stream_{query_id}", batch_id)
        if target.snapshot().has_applied(marker):
            # A stateful query only commits its state if every partition of the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, marker)

    query = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{target.path}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    return target.snapshot()
