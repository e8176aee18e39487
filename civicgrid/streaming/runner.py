"""Write streams to tables with exactly-once semantics.

Spark replays an interrupted micro-batch with the same batch ID. Tables use that ID as the version
and skip versions that already exist, so replays are idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from civicgrid.operators.relational import null_safe_join
from civicgrid.sources import store
from civicgrid.sources.keyed_table import KeyedTable

# State is unbounded without a watermark, so keep it on disk and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    path: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``on_batch`` on each micro-batch, checkpointing to ``<path>_progress``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.temporary_stages(batch_df.sparkSession):
            on_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_state_settings(stream_df.sparkSession):
        query = writer.start(checkpointLocation=f"{path}_progress")
    query.awaitTermination()


def sync_aggregation(
    aggregates: DataFrame, table: KeyedTable, every: str | None
) -> DataFrame:
    """Sync ``table`` with a streaming aggregation grouped by its keys and return its contents."""

    def upsert_batch(changed_rows: DataFrame, batch_id: int) -> None:
        if store.has_version(table.spark, table.path, batch_id):
            # A replayed batch is already stored, but Spark's state only advances if it is computed.
            changed_rows.write.format("noop").mode("append").save()
        table.upsert(changed_rows, batch_id)

    run_stream(aggregates, upsert_batch, table.path, every, "update")
    return table.read()


def aggregate_incrementally(
    stream_df: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_aggregates: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    every: str | None,
    on_change: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Merge each micro-batch's partial aggregates into ``table`` and return its contents.

    ``merge_aggregates`` combines rows with the same keys; ``on_change`` receives the changed rows.
    Spark disables adaptive query execution (AQE) for stateful streams. Keeping the state in the
    table instead lets the joins in ``aggregate_batch`` still use AQE skew handling.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials = store.materialise(aggregate_batch(batch_df))
        existing = null_safe_join(
            table.read(before=batch_id, near=partials),
            partials,
            table.keys,
            "left_semi",
        )
        changed_rows = table.upsert(
            merge_aggregates(partials.unionByName(existing)), batch_id
        )
        if on_change:
            on_change(changed_rows)

    run_stream(stream_df, merge_batch, table.path, every)
    return table.read()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
