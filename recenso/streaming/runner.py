"""Helpers for running streaming queries that update tables in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from recenso.sources.batches import KeyedTable
from recenso.sources.tables import read_table, write_table

FILES_PER_BATCH = 1000
# Use RocksDB because streaming state holds one row per sector and may not fit on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    progress_dir: str,
    interval: str | None,
) -> None:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch number.

    Batch numbers start at 1 and are stable across replays. `STATE_STORE_SETTINGS` supplies defaults
    for state store options that the session hasn't set.
    """
    conf = stream.sparkSession.conf
    for key, value in STATE_STORE_SETTINGS.items():
        conf.set(key, conf.get(key, value))
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{progress_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id + 1)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_summary(
    entities: DataFrame,
    locate: Callable[[DataFrame], DataFrame],
    members: KeyedTable,
    summarise: Callable[[DataFrame], DataFrame],
    summary: KeyedTable,
    interval: str | None,
) -> None:
    """Incrementally maintain a per-group summary table from a stream of entity updates.

    Spark can't chain streaming aggregations in update mode, so the work is split into two stages.
    `entities` streams the resolved state of each entity, with no watermark because late data is
    always accepted. In each batch, `locate` adds group keys to the changed entities, which are
    upserted into `members` (clustered by group). Only the affected groups are then read and
    recomputed. Applying deltas instead would accumulate rounding errors.
    """
    spark = entities.sparkSession
    progress_dir = f"{summary.path}_stream"

    def upsert_batch(updates: DataFrame, batch_number: int) -> None:
        # Writing the batch commits the streaming state, even on a replay. Reading it back runs the
        # remaining work in the caller's session, where adaptive query execution isn't disabled.
        write_table(updates, progress_dir, "updates")
        changed = members.merge(
            locate(read_table(spark, progress_dir, "updates", updates.schema.toDDL())),
            batch_number,
        )
        summary.merge(
            summarise(members.read(groups=changed.select(*summary.key).distinct())),
            batch_number,
        )

    run_batches(entities, upsert_batch, progress_dir, interval)
