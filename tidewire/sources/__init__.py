"""Topic sources: the message frame, captured topics, tables as topics, Kafka."""

from tidewire.sources.capture import read_capture, read_capture_stream, write_capture
from tidewire.sources.frame import (
    FRAME_COLUMNS,
    FRAME_SCHEMA,
    FRAME_WITH_HEADERS,
    MESSAGE_KEY,
    FrameError,
    as_frame,
    check_frame,
)
from tidewire.sources.tables import (
    documents_topic,
    events_topic,
    pages_topic,
    read_table,
    table_as_topic,
)

__all__ = [
    "FRAME_COLUMNS",
    "FRAME_SCHEMA",
    "FRAME_WITH_HEADERS",
    "MESSAGE_KEY",
    "FrameError",
    "as_frame",
    "check_frame",
    "documents_topic",
    "events_topic",
    "pages_topic",
    "read_capture",
    "read_capture_stream",
    "read_table",
    "table_as_topic",
    "write_capture",
]
