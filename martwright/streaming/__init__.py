"""Structured Streaming jobs that incrementally update warehouse tables.

Each function starts a stream and returns its ``StreamingQuery``. Without ``every``, the stream processes all available
data and stops; with a trigger interval such as ``"1 minute"`` it keeps running. Restarting it on the same warehouse
resumes from its checkpoint. No job sets a watermark, because late-arriving data must never be dropped.
"""
