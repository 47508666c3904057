"""Structured Streaming jobs over landed incident records.

Landed records arrive as Parquet files in a landing folder, one or more files
per fetch run. Each job reads that folder as a file stream, processes new
files in micro-batches and keeps a checkpoint, so a restart resumes after the
last committed batch. Every sink write is idempotent for its batch, so a batch
replayed after a stop between the write and the checkpoint commit adds nothing
twice.
"""
