"""Run streams for one micro-batch or to their end."""

from __future__ import annotations

import time

from pyspark.sql.streaming import DataStreamWriter

#: A trigger starts its first micro-batch at once and the next one after this time.
NEVER = "36500 days"


def run_to_end(writer: DataStreamWriter) -> None:
    """Process everything that is there, in as many micro-batches as the source makes of it, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_one_batch(writer: DataStreamWriter) -> None:
    """Process and commit one micro-batch and stop, whatever input is left. Without input it does nothing."""
    query = writer.trigger(processingTime=NEVER).start()
    while query.isActive and query.status["message"] != "Waiting for next trigger":
        time.sleep(0.1)
    failure = query.exception()
    query.stop()
    if failure:
        raise failure
