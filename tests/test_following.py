"""Tests that inbox polling flushes on the size or time threshold, whichever is reached first."""

from threading import Event, Timer

import pytest

from orderlake.sources.inbox import send_orders
from orderlake.streaming import following
from orderlake.streaming.landing import FlushPolicy, land
from tests.rows import make_event, events, values

HOUR = 3600


def follow(lake, flush_policy: FlushPolicy, monkeypatch, patience: float) -> list[str]:
    """Send two orders after the first flush and wait up to `patience` seconds for the next one."""
    inbox, stop_event = lake.folder("inbox"), Event()
    timeout_timer = Timer(patience, stop_event.set)

    def land_and_send(*args) -> None:
        land(*args)
        if timeout_timer.ident:
            stop_event.set()
        else:
            send_orders(events(lake.spark, make_event("b"), make_event("c")), inbox)
            timeout_timer.start()

    monkeypatch.setattr(following, "land", land_and_send)
    send_orders(events(lake.spark, make_event("a")), inbox)
    try:
        following.follow_inbox(lake, inbox, flush_policy, stop_event, poll_seconds=0.1)
    finally:
        timeout_timer.cancel()
    return values(lake.raw.read_events(), "order_id")


@pytest.mark.parametrize(
    "flush",
    [FlushPolicy(HOUR, size_bytes=300), FlushPolicy(interval_seconds=1)],
    ids=["size", "time"],
)
def test_either_threshold_triggers_flush(lake, monkeypatch, flush):
    assert follow(lake, flush, monkeypatch, patience=60) == ["a", "b", "c"]


def test_does_not_flush_below_both_thresholds(lake, monkeypatch):
    assert follow(lake, FlushPolicy(HOUR), monkeypatch, patience=1) == ["a"]
