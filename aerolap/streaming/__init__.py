"""Structured Streaming jobs over delivered file lines."""

from aerolap.streaming.ingest import (
    apply_stream_batch, read_daily_counts, read_line_stream, run_ingest_stream,
    stream_current_flights, stream_daily_flight_counts, stream_ingest_flight_files,
    stream_rejected_line_counts, version_monitor,
)

__all__ = [
    "apply_stream_batch", "read_daily_counts", "read_line_stream", "run_ingest_stream",
    "stream_current_flights", "stream_daily_flight_counts", "stream_ingest_flight_files",
    "stream_rejected_line_counts", "version_monitor",
]
