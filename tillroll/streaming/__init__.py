"""Structured Streaming jobs that process the feed.

Each job takes a stream of raw lines and a ``job_dir`` for its checkpoint and output table.
Restarting with the same folder resumes processing with exactly-once semantics. A job returns
its output table when the query stops, as determined by its ``TriggerConfig``.
``run_<name>(spark, data_dir)`` runs a job on the source tables, by default until they are drained.

No job sets a watermark, because lines can arrive months late and must still be included.
"""
