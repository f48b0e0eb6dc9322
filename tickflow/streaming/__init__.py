"""Structured Streaming versions of the jobs.

Every job reads a streaming DataFrame, keeps its progress (and any state) in
a checkpoint folder, and writes to sinks that tolerate a replayed
micro-batch: the Parquet file sink, or ``foreachBatch`` writes that overwrite
a folder named after the batch id. A job restarted on the same checkpoint
resumes from its committed position with its state, so nothing is lost or
written twice.
"""
