"""Starting micro-batch queries with a checkpoint.

Every streaming job here writes through ``foreachBatch`` and keeps its
progress (and state, if any) in a checkpoint folder, so a restart with the
same folder continues after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]

# Tasks per core in which Spark looks up the files of a micro-batch; by default it takes a task for every file.
LOOKUP_TASKS = 4
_LOOKUP_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def start_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
    processing_time: str | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch of ``stream``.

    Without ``processing_time`` the query drains what is available and stops
    (``availableNow``); with it, the query runs on that interval (arrival time).

    ``state_partitions`` sets the number of shuffle (and state store)
    partitions of a query started on a new checkpoint; a restarted query keeps
    the number its checkpoint recorded.  None keeps the session's setting.
    ``settings`` are further session settings the query starts with (the
    query keeps its own copy; the session is restored afterwards).
    """
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    lookups = LOOKUP_TASKS * stream.sparkSession.sparkContext.defaultParallelism
    wanted = {_LOOKUP_SETTING: str(lookups), **(settings or {})}
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    conf = stream.sparkSession.conf
    previous = {key: conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def run_to_end(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
    state_partitions: int | None = None,
    settings: dict[str, str] | None = None,
) -> None:
    """Drain everything available through ``handler`` and wait for the query to stop."""
    query = start_batches(stream, handler, checkpoint, output_mode, state_partitions=state_partitions,
                          settings=settings)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_side_by_side(
    streams: Sequence[DataFrame], handler: BatchHandler, checkpoint: str, settings: dict[str, str] | None = None
) -> None:
    """Drain stateless ``streams`` at the same time, each with a checkpoint of its own.

    Their batches are numbered as if the streams took turns: the handler gets
    batch ``n`` of stream ``k`` as batch ``n * len(streams) + k``.  If a stream
    fails, the others are stopped and go on from their checkpoints next time.
    """

    def in_turn(place: int) -> BatchHandler:
        return lambda batch, batch_id: handler(batch, batch_id * len(streams) + place)

    queries: list[StreamingQuery] = []
    try:
        for place, stream in enumerate(streams):
            queries.append(start_batches(stream, in_turn(place), f"{checkpoint}/{place}", settings=settings))
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    finally:
        for query in queries:
            query.stop()
