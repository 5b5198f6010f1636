"""Stopping and resuming checkpointed queries."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def committed_batches(query: StreamingQuery) -> int:
    """Micro-batches with input that the query has completed and committed so far."""
    return sum(1 for p in query.recentProgress if (p.get("numInputRows") or 0) > 0)


def stop_after_commits(query: StreamingQuery, batches: int = 1, timeout: float = 600.0,
                       stop_when_idle: bool = True) -> None:
    """Stop ``query`` once it has committed ``batches`` micro-batches with input.

    The stop does not wait for the batch in flight, so it may interrupt one
    mid-way; the checkpoint makes the restart redo that batch from its start.
    Unless ``stop_when_idle`` is off, it also stops once a trigger has run and
    found nothing left to read, so an empty or already consumed source does
    not hold it. If neither happens within ``timeout`` seconds, the query is
    stopped and ``TimeoutError`` raised.
    """
    deadline = time.monotonic() + timeout
    while query.isActive and committed_batches(query) < batches:
        if stop_when_idle and _idle(query):
            break
        if time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"no {batches} committed batches within {timeout} s")
        time.sleep(0.02)
    exc = query.exception() if not query.isActive else None
    query.stop()
    if exc is not None:
        raise exc


def _idle(query: StreamingQuery) -> bool:
    """Whether the query has run a trigger and found no new data to process."""
    status = query.status
    return bool(query.recentProgress) and not status.get("isDataAvailable", True) \
        and not status.get("isTriggerActive", True)


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger; raise its error if it failed."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
