"""Starting, running and stopping streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_query(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger_seconds: float | None = None,
    available_now: bool = False,
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` sink and a checkpoint folder.

    By default the next batch starts as soon as the last ends; with
    ``trigger_seconds`` batches start at that interval, and with
    ``available_now`` the query processes what is there and stops. The
    checkpoint keeps source offsets and window state, so a restart with the
    same folder resumes where the last run committed.

    ``state_partitions`` sets the shuffle partitions of this query alone
    (state store partitions and the aggregations inside its batches, where
    adaptive execution is off). A query takes the setting when it starts and
    keeps it in its checkpoint, so the session's own value is restored right
    after the start.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(process_batch)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    if not state_partitions:
        return writer.start()
    conf = df.sparkSession.conf
    previous = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, previous)


def bounded_partitions(spark) -> int:
    """The session's shuffle partitions, but no more than the cluster has cores."""
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(1, min(configured, spark.sparkContext.defaultParallelism))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (``availableNow``) query and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def run_until_stopped(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Block until the query ends, an interrupt arrives or it fails; then stop it."""
    try:
        if timeout_seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_seconds)
    except KeyboardInterrupt:
        log.info("stream interrupted; stopping")
    finally:
        query.stop()
