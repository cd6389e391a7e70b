"""Structured Streaming versions of the chart and word-count jobs.

Every stream keeps its progress and state in a checkpoint folder, so a stopped
job resumes where it left off without losing or repeating input.  Jobs run with
an ``availableNow`` trigger by default: they process whatever has landed, in
bounded micro-batches, and stop; scheduling them again continues the stream.
"""

from chartlex.streaming.jobs import (
    chart_csv_ingest_stream,
    chart_entries_stream_dedup,
    monthly_chart_report_stream,
    monthly_chart_report_watermark,
    word_count_stream,
)

__all__ = [
    "chart_entries_stream_dedup",
    "monthly_chart_report_stream",
    "monthly_chart_report_watermark",
    "word_count_stream",
]
