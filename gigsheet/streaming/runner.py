"""Helpers for processing the available input files in streaming micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gigsheet.sources.scratch import materialized

BatchHandler = Callable[[DataFrame, int], None]


def stored_first(apply_batch: BatchHandler) -> BatchHandler:
    """Wrap a batch handler so that each batch is materialized before the handler runs.

    The handler can then read the batch several times, or skip it on a replay, while the
    streaming state is still updated exactly once.
    """

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        with materialized(batch) as materialized_batch:
            apply_batch(materialized_batch, batch_id)

    return wrapper


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    apply_batch: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``apply_batch`` with each available micro-batch and its ID, then stop the query.

    An interrupted batch is replayed with the same batch ID.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def filter_to_batch_range(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter ``history`` to the batch's min/max range of a date or numeric column.

    Batches cover short time ranges, so Parquet statistics let the scan skip most of the history.
    """
    if not history.inputFiles():
        return history
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return history.filter(col(column).between(lit(min_value), lit(max_value)))
