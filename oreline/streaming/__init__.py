"""Structured Streaming jobs: file streams processed with ``foreachBatch``.

State lives in tables under the job's folder in the shared checkpoint root.
Every micro-batch writes only into folders named by its batch id, so a batch
that is replayed after a failure overwrites its own output, and progress is
tracked by the stream's checkpoint: a restart neither loses nor repeats rows.
No watermark is used -- late rows are never dropped.
"""
