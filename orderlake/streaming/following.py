"""Inbox polling that lands new records when a size or time threshold is reached.

Spark has no size-based trigger, so this module polls the inbox size and resumes the landing query
on each flush. The size only determines when to flush; the checkpoint determines which data is new.
"""

import time
from threading import Event

from py4j.protocol import Py4JJavaError

from orderlake.lake import Lake
from orderlake.sources import files
from orderlake.sources.inbox import stream_records
from orderlake.streaming.landing import FlushPolicy, land

POLL_SECONDS = 5


def follow_inbox(
    lake: Lake,
    inbox: str,
    flush: FlushPolicy = FlushPolicy(),
    stop_event: Event | None = None,
    poll_seconds: float = POLL_SECONDS,
) -> None:
    """Land the backlog, then flush by size or by interval, whichever comes first.

    Runs until ``stop_event`` is set. Files expiring from the inbox can mask its growth, which
    delays a flush until the end of its interval at most.
    """
    records = stream_records(lake.spark, inbox, flush.source_options())
    stop_event = stop_event or Event()
    inbox_bytes = 0
    pending_bytes = 0
    deadline = time.monotonic()
    while not stop_event.is_set():
        previous_bytes = inbox_bytes
        inbox_bytes = _get_inbox_size(lake, inbox, otherwise=inbox_bytes)
        pending_bytes += max(inbox_bytes - previous_bytes, 0)
        if pending_bytes >= flush.size_bytes or time.monotonic() >= deadline:
            pending_bytes = 0
            deadline = time.monotonic() + flush.interval_seconds
            land(records, lake, flush)
        stop_event.wait(min(poll_seconds, deadline - time.monotonic()))


def _get_inbox_size(lake: Lake, inbox: str, otherwise: int) -> int:
    """Return the inbox size in bytes, or ``otherwise`` if a producer moved a file mid-listing."""
    try:
        return files.total_bytes(lake.spark, inbox)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.io.FileNotFoundException":
            raise
        return otherwise
