"""Readers for the message log and the tables around it."""

from changeloom.sources.log import (
    incremental_scan,
    next_offsets,
    read_log,
    read_table,
    start_positions,
    tag_filter,
    topic_scan,
)

__all__ = [
    "next_offsets",
    "read_log",
    "read_table",
    "start_positions",
    "tag_filter",
    "topic_scan",
]
