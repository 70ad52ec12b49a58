"""Structured Streaming jobs: the archive stream, running totals with a
changelog sink, snapshot tables, and the streaming ingest.

Every query keeps a checkpoint, so a restart resumes where the last
committed batch ended. Jobs of ``(spark, root)`` run their query until the
input present now is processed (``availableNow``) and return what the sink
holds, read back in batch.
"""
