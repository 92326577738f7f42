"""Structured Streaming forms of the telemetry jobs.

``stages`` holds the streaming DataFrame transformations, ``state`` their
keyed state, ``batches`` the stages that keep their state in tables, ``runs`` the replay of
stored tables through them, and ``takeover`` a batch job that finishes what they left open.
"""

from sitewatch.streaming.runs import (
    staged_stream_restart,
    stream_daily_diff,
    stream_daily_max,
    stream_daily_windows,
    stream_decode_messages,
    stream_flag_late,
    stream_late_rate,
    stream_leak_join,
    stream_running_moves,
    stream_store_points,
    telemetry_topology,
)
from sitewatch.streaming.takeover import batch_takeover_job

__all__ = [
    "batch_takeover_job",
    "staged_stream_restart",
    "stream_daily_diff",
    "stream_daily_max",
    "stream_daily_windows",
    "stream_decode_messages",
    "stream_flag_late",
    "stream_late_rate",
    "stream_leak_join",
    "stream_running_moves",
    "stream_store_points",
    "telemetry_topology",
]
