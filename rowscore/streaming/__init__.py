"""Structured Streaming forms of the batch jobs.

Stateful operators keep per-run state with ``applyInPandasWithState`` and
event-time timeouts bounded by a watermark.  A row whose key is null is a
clock row: it only moves event time forward (for example to close a run at
the end of a replay) and never produces output.
"""
