"""Streaming merge of landed files into a history table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from issuerbook.jobs.run import Run
from issuerbook.plans.table import History

# Approximate input size per micro-batch when processing a backlog. Each batch is committed separately.
BATCH_BYTES = 256 * 2**30


def start_merge_stream(
    run: Run, history: History, every: str | None = None, batch_bytes: int = BATCH_BYTES
) -> StreamingQuery:
    """Start a streaming query that merges unprocessed files into a history table in micro-batches.

    If `every` is set to a trigger interval, such as "5 minutes", the query keeps polling; otherwise it stops once
    all available files are processed. A restart resumes from the checkpoint in the warehouse. A batch that
    was merged but not yet checkpointed is replayed, which is safe because the merge is idempotent. There is no
    watermark: rows are ordered by fetch time, however late they arrive.
    """
    (source,) = history.delivery.inputs

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        Run(batch_df.sparkSession, run.landing.folder.root, run.warehouse.root).merge(
            history, batch_df
        )

    return (
        history.delivery(run.landing.stream(source, batch_bytes))
        .writeStream.outputMode("update")
        .option(
            "checkpointLocation", run.warehouse.folder.path(f"streams/{history.name}")
        )
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(merge_batch)
        .start()
    )
