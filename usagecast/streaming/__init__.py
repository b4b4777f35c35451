"""Structured Streaming jobs over landing folders of telemetry and exports.

Each job reads a folder of Parquet files as a file stream, keeps its state
in a checkpoint below the store root, and writes its result table through
``foreachBatch`` sinks that are idempotent per batch, so a restart from the
checkpoint neither loses nor double counts rows.
"""
