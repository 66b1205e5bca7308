"""Streaming sinks with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from arrears.operators.cleaning import keep_latest
from arrears.operators.columns import with_columns
from arrears.sources.merged_table import MergedTable
from arrears.sources.output import Output
from arrears.sources.scratch import releasing

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_BATCH = "_batch"


def append_stream(
    stream: DataFrame,
    output: Output,
    name: str,
    trigger_interval: str | None,
    prepare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Transform and append each micro-batch, and return the table once the query terminates.

    The table records its last batch ID, so a batch replayed after a restart is not appended twice.
    """
    table = MergedTable(output.spark, output.path(name), combine=lambda df: df)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id != table.merged_batches().get("last"):
            with releasing(output.spark):
                table.merge(prepare(batch_df), {"last": batch_id})

    _run_streaming_query(
        stream.writeStream.foreachBatch(append_batch), output, name, trigger_interval
    )
    return table.read()


def upsert_stream(
    stream: DataFrame,
    output: Output,
    name: str,
    trigger_interval: str | None,
    keys: Sequence[str],
    version: str = _BATCH,
) -> DataFrame:
    """Upsert each micro-batch, and return the table once the query terminates.

    Keeps the row with the highest ``version`` per key, by default the row from the latest batch.
    Replaying a batch after a restart is therefore idempotent.
    """
    combine = partial(keep_latest, keys=keys, version=[version])
    table = MergedTable(output.spark, output.path(name), combine)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(with_columns(batch_df, {_BATCH: f"{batch_id}L"}))

    _run_streaming_query(
        stream.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        name,
        trigger_interval,
    )
    return table.read().drop(_BATCH)


def _run_streaming_query(
    writer: DataStreamWriter, output: Output, name: str, trigger_interval: str | None
) -> None:
    """Process the available data and stop, or keep running given an interval such as '1 minute'."""
    # State grows with applicants and cases, so use RocksDB unless the session sets a provider.
    if output.spark.conf.get(STATE_STORE_SETTING, None) is None:
        output.spark.conf.set(STATE_STORE_SETTING, _ROCKS_DB)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", output.path(f"checkpoints/{name}"))
    writer.trigger(**trigger).start().awaitTermination()
