"""Structured Streaming jobs. Like a batch job, each takes a Spark session and the input data directory.

A run processes the files that have arrived since the last run with the same ``output_dir``, at most
``files_per_batch`` per micro-batch, and returns the cumulative result. If ``every`` sets a trigger interval, such as
``"1 minute"``, the job keeps running instead. Late data is always accepted, so there is no watermark. Seen keys are
tracked in Spark's state store, which is disk-backed and checkpointed, so no batch rescans the stream's history.
"""
