"""A ``foreachBatch`` sink that writes a stream to warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citylens.sources.warehouse import Draft, Warehouse

BatchHandler = Callable[[Draft, DataFrame], None]


def start_warehouse_sink(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits one warehouse version per micro-batch.

    The query triggers every ``interval`` (such as '5 minutes'); without one, it processes the available data and stops.
    Restarting with the same ``name`` resumes from its checkpoint. Spark may then replay the last batch,
    so ``process_batch`` must be idempotent.
    """

    def commit_batch(batch_df: DataFrame, _: int) -> None:
        with warehouse.update() as draft:
            process_batch(draft, batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"_streams/{name}"))
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
