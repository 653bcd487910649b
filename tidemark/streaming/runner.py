"""Starting a stream and draining what has landed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def drain(
    stream: DataFrame,
    checkpoint: str,
    batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Run ``batch`` on every micro-batch with progress kept at ``checkpoint``.

    With ``until_caught_up`` the query processes everything that has landed
    (``availableNow``) and stops; otherwise it keeps running and the caller
    owns the returned query.
    """
    writer = (
        stream.writeStream.foreachBatch(batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
