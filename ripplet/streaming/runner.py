"""Start a streaming query under a chosen trigger and run it over all available input.

Jobs in this library are ordinary streaming queries; for replays and tests they are driven
until the input is used up:

- ``available_now``: process everything present at start in bounded batches, then stop
  (it also runs the final no-data batch that lets watermarks close windows and joins),
- ``default``: next batch as soon as the last ends, stopped once all input is processed,
- ``every N seconds``: a fixed processing-time interval, stopped the same way,
- ``continuous``: continuous processing for row-wise queries (checkpoint every second).

A query restarted with the same checkpoint folder resumes after its last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TRIGGERS = ("available_now", "default", "every 2 seconds")


def start(writer: DataStreamWriter, checkpoint: str, trigger: str = "available_now",
          query_name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger.startswith("every "):
        writer = writer.trigger(processingTime=trigger[len("every "):])
    elif trigger.startswith("continuous"):
        interval = trigger[len("continuous"):].strip() or "1 second"
        writer = writer.trigger(continuous=interval)
    elif trigger != "default":
        raise ValueError(f"unknown trigger {trigger!r}")
    return writer.start()


def run(writer: DataStreamWriter, checkpoint: str, trigger: str = "available_now",
        query_name: str | None = None) -> StreamingQuery:
    """Start the query and return once all available input has been processed."""
    query = start(writer, checkpoint, trigger, query_name)
    try:
        if trigger == "available_now":
            query.awaitTermination()
        else:
            query.processAllAvailable()
    finally:
        if query.isActive:
            query.stop()
    err = query.exception()
    if err is not None:
        raise err
    return query


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", trigger: str = "available_now",
                query_name: str | None = None) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` on every micro-batch of ``stream``. A table used
    directly as the handler learns the stream's schema first, so it reads back (empty) even
    when no batch ever runs."""
    if getattr(handle, "schema", False) is None:
        handle.schema = stream.schema
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle)
    return run(writer, checkpoint, trigger, query_name)
