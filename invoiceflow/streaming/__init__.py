"""Structured Streaming jobs over appended files of the service logs.

Each job reads a folder of Parquet files as a stream with the table's
declared schema, checkpoints its progress, and writes every micro-batch into
its own ``batch_id`` partition with dynamic overwrite: a batch that is run
again after a failure replaces what it wrote, so sinks see each row once.
"""
