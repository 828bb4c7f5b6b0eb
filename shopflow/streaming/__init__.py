"""Checkpointed Structured Streaming jobs.

Every job takes a streaming DataFrame (or a stored path read as a stream
of files), an output folder and a checkpoint folder, and returns the
started ``StreamingQuery``.  Sinks are exactly-once: append queries use
the file sink, and ``foreachBatch`` sinks overwrite one folder per batch
id, so a replayed batch rewrites the same output.
"""
