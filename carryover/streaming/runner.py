"""Stream files from an inbox directory into a store, publishing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from carryover.runtime.scratch import scratch_scope
from carryover.runtime.settings import SHUFFLE_PARTITIONS, overridden, state_partitions
from carryover.schemas import INPUT_SCHEMAS
from carryover.sources.warehouse import Release, Warehouse

# Delivery column for each streamable table. Rows with the same value arrive together.
_DELIVERY_COLUMNS = {
    "balance_feed": "staged_at",
    "accumulator_feed": "staged_at",
    "file_lines": "file_path",
}
_REPLAYED_DELIVERIES = 3
_MAX_BATCH_BYTES = 256 << 30
_QUERY_START_LOCK = Lock()

# Use RocksDB because state with one row per subscriber and counter exceeds the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSpec:
    """A stream's source table and its micro-batch processing logic.

    `aggregate` is an optional streaming aggregation. When set, `publish` receives only the groups
    updated by the batch. Set `state_partitions` when the aggregation state is known to stay small.
    """

    name: str
    source: str
    publish: Callable[[Release, DataFrame], None]
    aggregate: Callable[[DataFrame], DataFrame] | None = None
    state_partitions: int | None = None

    def plan(self, df: DataFrame) -> DataFrame:
        """Apply the aggregation, if any, to produce the input for `publish`."""
        return self.aggregate(df) if self.aggregate else df

    @property
    def progress(self) -> str:
        """Marker key for the last published batch ID, and the store's checkpoint subdirectory."""
        return f"streams/{self.name}"


def run_stream(
    warehouse: Warehouse, stream: StreamSpec, inbox_dir: str | None
) -> Warehouse:
    """Process new inbox files, or replay the source table if `inbox_dir` is None.

    Returns the updated warehouse.
    """
    if inbox_dir is None:
        replay_source_table(warehouse, stream)
    else:
        process_available_files(warehouse, stream, inbox_dir)
    current = warehouse.reopen()
    if stream.progress not in current.marks:
        with current.release(f"{stream.name}, empty tables") as release:
            empty_df = current.spark.createDataFrame([], INPUT_SCHEMAS[stream.source])
            stream.publish(release, stream.plan(empty_df))
            release.mark(stream.progress, -1)
    return current


def process_available_files(
    warehouse: Warehouse, stream: StreamSpec, inbox_dir: str
) -> None:
    """Process the Parquet files that have arrived since the last run, then stop.

    Spark's checkpoint tracks the files in each batch, and Spark retries any batch it did not
    commit. To keep publishing idempotent, each release records its batch ID, and retrying an
    already published batch only rebuilds Spark's state.
    """
    spark = warehouse.spark
    progress_key = stream.progress

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = warehouse.reopen()
        last_published_id = current.marks.get(progress_key, -1)
        if batch_id < last_published_id:
            raise RuntimeError(
                f"the checkpoint of {stream.name} is behind the store; was it lost?"
            )
        if batch_id == last_published_id:
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark), current.release(
            f"{stream.name}, batch {batch_id}"
        ) as release:
            stream.publish(release, batch_df)
            release.mark(progress_key, batch_id)

    source_df = (
        spark.readStream.schema(INPUT_SCHEMAS[stream.source])
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=_MAX_BATCH_BYTES,
            maxFileAge="36500d",
        )
        .parquet(inbox_dir)
    )
    writer = (
        stream.plan(source_df)
        .writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .option(
            "checkpointLocation", f"{warehouse.store_dir}/{progress_key}/checkpoint"
        )
        .trigger(availableNow=True)
    )
    # A streaming query copies the session config on start, so override it only for that call.
    with _QUERY_START_LOCK, overridden(spark, _state_settings(spark, stream)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_source_table(warehouse: Warehouse, stream: StreamSpec) -> None:
    """Replay the stored source table through the stream as a few out-of-order deliveries.

    The stream stops after each delivery and resumes from its checkpoint, simulating nightly runs.
    An interrupted replay is safe to rerun.
    """
    stream_dir = f"{warehouse.store_dir}/{stream.progress}"
    inbox_dir = f"{stream_dir}/inbox"
    fs = warehouse.files
    bucket_expr = pmod(
        xxhash64(_DELIVERY_COLUMNS[stream.source]), lit(_REPLAYED_DELIVERIES)
    )
    buckets = range(_REPLAYED_DELIVERIES)
    pending_buckets = [
        bucket for bucket in buckets if not fs.exists(f"{inbox_dir}/{bucket}")
    ]
    fs.make_folder(inbox_dir)
    with fs.working_folder(stream_dir) as staging_dir:
        df = warehouse[stream.source].withColumn("turn", bucket_expr)
        df.filter(col("turn").isin(pending_buckets)).write.parquet(
            staging_dir, "append", "turn"
        )
        for bucket in buckets:
            if fs.exists(f"{staging_dir}/turn={bucket}"):
                fs.move(f"{staging_dir}/turn={bucket}", f"{inbox_dir}/{bucket}")
            process_available_files(warehouse, stream, inbox_dir)


def _state_settings(spark: SparkSession, stream: StreamSpec) -> dict[str, str | int]:
    """Return the state store config overrides for a stream with an aggregation.

    By default, the state would get as many partitions as the largest batch shuffle.
    """
    if stream.aggregate is None:
        return {}
    num_partitions = stream.state_partitions or state_partitions(spark)
    return {SHUFFLE_PARTITIONS: num_partitions, **_ROCKSDB_STATE_SETTINGS}
